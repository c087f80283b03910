from collections import Counter
from random import Random

import pytest

from tallyhouse import schemas
from tallyhouse.operators.matching import match_greedily
from tallyhouse.plans.recoding import FORMER_CODES, sync_and_merge_recoded
from tallyhouse.queries import facilities, quality, shared_sql
from tests.building import create_df, responses, collect_sorted, build_site_list
from tests.comparison import assert_same_rows, connect


def sequential_greedy_match(pairs: list[tuple]) -> list[tuple]:
    """Return the (rank, left, right, ...) pairs accepted by sequential greedy matching."""
    accepted = []
    for pair in sorted(pairs):
        if all(pair[1] != other[1] and pair[2] != other[2] for other in accepted):
            accepted.append(pair)
    return accepted


@pytest.mark.parametrize(
    "tail_pairs", [0, 1000], ids=["only rounds", "rounds and a tail"]
)
def test_distributed_greedy_match_equals_sequential_match(spark, tail_pairs):
    rng = Random(1)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(300)}
    edges |= {(0, right) for right in range(150)}
    pairs = [((rng.randrange(3), *edge), *edge) for edge in sorted(edges)]
    pairs += [
        ((9, step, 0), 500 + step // 2, 500 + (step + 1) // 2) for step in range(12)
    ]
    pairs_df = spark.createDataFrame(
        pairs, "rank struct<a: int, b: int, c: int>, left int, right int"
    )
    assert collect_sorted(
        match_greedily(pairs_df, tail_pairs)
    ) == sequential_greedy_match(pairs)
    assert match_greedily(pairs_df.limit(0)).isEmpty()


def test_recoded_facility_keeps_id_name_and_satellites(spark, store):
    # Org unit u11 has two rows with old codes; site 12 has one, under a different org unit.
    existing_rows = [
        (1, "elsewhere", "old-a", "central", "u11", None, None, 1),
        (2, "site 11.", "old-b", "central", "u11", None, None, 2),
        (3, "site 12b", "old-c", "satellite", "gone", None, None, 4),
        (4, "site 4", "4", "central", "u4", None, None, 4),
    ]
    store.replace_tables(
        {schemas.FACILITY: create_df(spark, schemas.FACILITY, existing_rows)}
    )
    responses_df = responses(
        spark,
        ("central", None, build_site_list(4, 11)),
        ("central_grp", None, {"organisationUnitGroups": [{"id": "g"}, {"id": "h"}]}),
        ("satellite", "g", build_site_list(11, 9999)),
        ("satellite", "h", build_site_list(4, 12)),
    )
    for _ in range(2):
        sync_and_merge_recoded(store, responses_df)
        columns = "id", "name", "mflcode", "org_unit", "parent_id"
        assert collect_sorted(store.read(schemas.FACILITY), *columns) == [
            (1, "elsewhere", "old-a", "u11", 1),
            (2, "site 11.", "11", "u11", 2),
            (3, "site 12b", "12", "u12", 4),
            (4, "site 4", "4", "u4", 4),
            (7, "site 9999", "9999", "u9999", 2),
        ]
        assert collect_sorted(store.read(FORMER_CODES)) == [
            (2, "old-b", "11", "same_unit"),
            (3, "old-c", "12", "similar_name"),
        ]


def test_merge_recoded_facilities_equals_sequential_match_of_duplicates(
    spark, data_dir
):
    with connect(data_dir) as conn:
        existing_ids = {
            row[0] for row in conn.sql("SELECT id FROM facility").fetchall()
        }
        report_counts = Counter(
            row[0] for row in conn.sql("SELECT facility_id FROM reports").fetchall()
        )
        upserted_codes_sql = f"""WITH {shared_sql.RESPONSES}, {shared_sql.UNITS}
            SELECT mflcode FROM central_changes UNION SELECT mflcode FROM standalone_changes"""
        upserted_codes = {row[0] for row in conn.sql(upserted_codes_sql).fetchall()}
        conn.sql(f"CREATE TABLE synced AS {facilities.MERGE_FACILITIES_SQL}")
        conn.sql("CREATE OR REPLACE VIEW facility AS FROM synced")
        sites = {
            row["id"]: row for row in conn.table("synced").to_arrow_table().to_pylist()
        }
        duplicates = conn.sql(quality.FACILITY_DUPLICATES_SQL).fetchall()

    matches = sequential_greedy_match(
        [
            (
                (reason, distance is None, distance, old_id, sites[new_id]["mflcode"]),
                old_id,
                new_id,
            )
            for a, b, reason, distance in duplicates
            for old_id, new_id in [(a, b), (b, a)]
            if sites[old_id]["mflcode"] not in upserted_codes
            and new_id not in existing_ids
        ]
    )
    codes = {site_id: site["mflcode"] for site_id, site in sites.items()}
    for (reason, *_), old_id, new_id in matches:
        overrides = {
            "name": sites[old_id]["name"],
            "former": codes[old_id],
            "reason": reason,
        }
        sites[old_id], codes[old_id] = sites.pop(new_id) | overrides, codes[new_id]
    fields = "former", "reason", "name", "category", "org_unit", "longitude", "latitude"
    expected = [
        (
            site["mflcode"],
            existing_id,
            *map(site.get, fields),
            codes.get(site["parent_id"]),
            report_counts[existing_id],
        )
        for site_id, site in sites.items()
        for existing_id in [site_id if site_id in existing_ids else None]
    ]
    assert matches
    assert_same_rows(
        facilities.merge_recoded_facilities(spark, data_dir).collect(), expected
    )
