from edgewise.operators import components, label_rounds
from tests.test_components import brute_rounds


def long_chain_graph():
    """A two-way chain of 60 vertices with a one-way branch into ids without a label, among 6,000 lone vertices."""
    chain = list(range(1, 61))
    edges = [e for a, b in zip(chain, chain[1:]) for e in ((a, b), (b, a))]
    edges += [(60, 901), (901, 902), (902, 903), (903, 901), (5, 5)]
    return edges, set(chain) | set(range(10_000, 16_000))


def changes(spark, edges, seeds, **options):
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    stats = label_rounds.label_changes(e, spark.createDataFrame([(v,) for v in seeds], "id bigint"), **options)
    return [(s.round, s.changed, s.labeled) for s in stats]


def test_a_long_chain_does_not_need_a_job_for_every_hop(spark, monkeypatch):
    saved = []
    write_state = components._write_state
    monkeypatch.setattr(components, "_write_state", lambda df, path: saved.append(path) or write_state(df, path))
    edges, seeds = long_chain_graph()
    expected = brute_rounds(edges, seeds)
    assert changes(spark, edges, seeds) == expected
    assert len(expected) > 60 and len(saved) < 20


def test_a_group_too_large_for_a_task_goes_on_over_the_whole_graph(spark):
    edges, seeds = long_chain_graph()
    edges = [e for e in edges if max(e) < 12 or min(e) > 900]
    assert changes(spark, edges, seeds, group_edges=3) == brute_rounds(edges, seeds)
