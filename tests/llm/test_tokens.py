import os
from collections import Counter

import pytest
import sentencepiece

from edgewise.llm.piece_codec import encode
from edgewise.llm.queries import document_token_counts
from edgewise.llm.token_counts import token_counts
from tests.llm.rows import TEXTS, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_decoded_text_equal_the_library(spark, library):
    found = [(r.doc_id, tuple(r.ids), r.decoded) for r in encode(documents(spark), MODEL).collect()]
    ids = [(i, tuple(library.encode(t or ""))) for i, t in TEXTS]
    assert Counter(found) == Counter((i, x, library.decode(list(x))) for i, x in ids)


def test_table_texts_equal_the_library(spark, library, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    for row in encode(docs, MODEL).collect():
        assert row.ids == library.encode(texts[row.doc_id])
        assert row.decoded == library.decode(row.ids)


@pytest.mark.parametrize("common", [0, 3, 400_000])
def test_counts_equal_the_library_however_many_words_are_common(spark, library, common):
    found = {r.doc_id: r.n_tokens for r in token_counts(documents(spark), MODEL, common=common).collect()}
    expected = Counter()
    for i, text in TEXTS:
        expected[i] += len(library.encode(text or ""))
    assert found == dict(expected)


def test_every_row_has_its_own_bytes_and_tokens(spark, library, tmp_path):
    rows = [*TEXTS, (None, "no id either"), (6, "another text")]
    documents(spark, rows).select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    found = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in document_token_counts(spark, str(tmp_path)).collect())
    assert found == Counter((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows)


def test_empty_table(spark):
    assert encode(documents(spark, []), MODEL).collect() == []
    assert token_counts(documents(spark, []), MODEL).collect() == []
