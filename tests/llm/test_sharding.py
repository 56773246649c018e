from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_df,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
MIXTURE = {"web": 1500, "code": 600, None: 290, "law": 13}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in MIXTURE.items() for _ in range(count)]
    return make_df(
        spark,
        [(n // 2, None, source) for n, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def placed(docs):
    return check_and_drop_conflicting_columns(
        assign_shards(with_conflicting_columns(docs), 7)
    )


def test_shards_are_balanced_with_contiguous_slots(placed):
    slots_by_shard = defaultdict(list)
    for *_, shard, slot in placed:
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(7))
    assert sorted(map(len, slots_by_shard.values())) == [343] * 5 + [344] * 2
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_and_their_prefixes_preserve_source_distribution(placed):
    for shard in range(7):
        for prefix_length in (50, 400):
            source_counts = Counter(
                row[2] for row in placed if row[3] == shard and row[4] < prefix_length
            )
            for source, count in MIXTURE.items():
                assert (
                    abs(
                        source_counts[source]
                        - source_counts.total() * count / len(placed)
                    )
                    < 2
                )


def test_shard_assignment_depends_on_seed_not_partitioning(docs, placed, configure):
    assert Counter(map(tuple, assign_shards(docs, 7, seed=1).collect())) != Counter(
        placed
    )
    configure({"spark.sql.shuffle.partitions": "5"})
    assert Counter(
        map(tuple, assign_shards(docs.repartition(3), 7).collect())
    ) == Counter(placed)


def test_fewer_rows_than_shards(spark):
    rows = assign_shards(
        make_df(spark, [(None, None, None)] * 3, DOCUMENT_SCHEMA), 24
    ).collect()
    assert sorted((row.shard, row.slot) for row in rows) == [(0, 0), (8, 0), (16, 0)]


def test_part_files_are_written_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"), rows_per_file=500)
    files = sorted(tmp_path.glob("shards/shard=1/part=*/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert (len(files), slots) == (3, list(range(1201)))
