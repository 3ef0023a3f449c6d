from tests.llm.support import sorted_rows
from touchline.llm import tiles
from touchline.sources.tables import create_small_df

TILE_MEMBER_SCHEMA = "id long, group long, bytes long, group_size long, n_cells long, connected boolean, lot long"


def test_replication_to_large_group_avoids_per_key_join_explosion(spark, monkeypatch):
    large_group_ids = range(130)
    foreign_ids = range(200, 220)
    join_results = []
    members = [
        (n, 1, 8, len(large_group_ids), len(large_group_ids), True, n)
        for n in large_group_ids
    ] + [(n, 2, 8, 22, 1, True, 0) for n in foreign_ids]
    members += [(n, 2, 8, 22, 1, True, 0) for n in (300, 301)]
    postings = [
        (key, n, False) for key in range(30) for n in (*large_group_ids, *foreign_ids)
    ]
    postings += [(99, 63, True), (99, 64, False), (99, 300, True), (99, 301, False)]
    input_dfs = create_small_df(spark, members, TILE_MEMBER_SCHEMA), create_small_df(
        spark, postings, "key long, owner long, visiting boolean"
    )
    original_join = type(input_dfs[0]).join
    monkeypatch.setattr(
        type(input_dfs[0]),
        "join",
        lambda *args: join_results.append(original_join(*args)) or join_results[-1],
    )
    expected = [(n, 1, cell) for n in foreign_ids for cell in large_group_ids] + [
        (300, 1, 64),
        (301, 1, 63),
        (301, 1, 64),
    ]
    assert sorted_rows(
        tiles._replicate_to_foreign_cells(*input_dfs).drop("bytes")
    ) == sorted_rows(expected)
    assert max(joined_df.count() for joined_df in join_results) <= len(postings)
