import numpy as np
import pyarrow as pa
import pytest

from carebill.llm import holders
from carebill.llm.arrays import RaggedArray
from tests.support import to_multiset


def make_shingle_table(shingles_by_id):
    columns = {
        "doc_id": list(shingles_by_id),
        "n_shingles": list(map(len, shingles_by_id.values())),
        "shingles": [
            np.array(shingles, np.int64).tobytes()
            for shingles in shingles_by_id.values()
        ],
    }
    return pa.table(columns)


@pytest.mark.parametrize("task_load", [3, 24, 2**19])
def test_shared_shingle_counts_are_independent_of_block_size(spark, task_load):
    """The first ten sets are split into blocks of one, blocks of eight and two, or a single block."""
    shingles_by_id = {n: [-1, -2, 100 + n] for n in range(10)}
    shingles_by_id |= {20: range(4), 21: range(5), 22: range(7), 23: [50, 51]}
    shingles_df = spark.createDataFrame(make_shingle_table(shingles_by_id)).coalesce(1)
    expected = [
        *((n, 3, 10, 0, 2) for n in range(10)),
        (20, 4, 3, 20, 4),
        (21, 5, 3, 20, 4),
    ]
    assert to_multiset(
        holders.count_shared_shingles(shingles_df, 48, 80, task_load)
    ) == to_multiset(expected)


def test_hot_shingle_does_not_skew_buckets():
    [block] = make_shingle_table({n: [-1, n] for n in range(5000)}).to_batches()
    buckets = RaggedArray.from_bytes(
        holders._partition_entries(block, 100)["entries"], holders._ENTRY_DTYPE
    )
    assert buckets.sizes.sum() == 10_001
    assert buckets.sizes.max() < 200
