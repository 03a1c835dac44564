"""Connected groups against a plain walk over the same edges."""

import random

from sparkfin.llm.components import connected_groups


def test_groups_of_paths_stars_and_rings(spark):
    pick = random.Random(5)
    ids = pick.sample(range(10_000), 400)
    edges = list(zip(ids[:150], ids[1:150])) + [(ids[200], other) for other in ids[201:260]] + list(zip(ids[300:330], ids[301:330] + [ids[300]]))
    edges += edges[:20] + [(ids[390], ids[390]), (None, 3), (4, None)]
    group = {k: {k} for edge in edges for k in edge}
    for a, b in edges:
        if a is not None and b is not None and group[a] is not group[b]:
            group[a] |= group[b]
            for k in group[a]:
                group[k] = group[a]
    found = {r.id: r.group for r in connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: min(members) for k, members in group.items() if k is not None and len(members) > 1}


def test_no_edges(spark):
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0
