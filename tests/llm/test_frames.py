import pytest

from carebill.llm.frames import flag_listed_ids
from tests.support import to_multiset, make_df


@pytest.mark.parametrize("most_masks", [2, 100])
def test_flags_same_ids_with_and_without_broadcast_join(spark, configure, most_masks):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids_to_flag = [-(2**63), -1, 0, 63, 64, 64, 2**63 - 1]
    rows = [(n, "a") for n in [*ids_to_flag, None, -64, 1, 127, 2**62]]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    flagged_df = flag_listed_ids(
        docs_df, make_df(spark, "doc_id long", [*zip(ids_to_flag), (None,)]), most_masks
    )
    assert to_multiset(flagged_df) == to_multiset(
        [(n, text, n in ids_to_flag) for n, text in rows]
    )
    plan = flagged_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == (most_masks == 100)
