"""Tests that payload parsing matches Python's strict JSON parser. All test data is synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carebill.commands.pricing import parse_payload
from tests.one_at_a_time import INVALID, parse_payload_elements
from tests.support import to_multiset, make_df

EDGE_CASE_PAYLOADS = [
    '[{"procedure_id":1}] trailing',
    '[{"procedure_id":1}]]',
    '[{"procedure_id":1}],',
    '[{"procedure_id":1}],[{"procedure_id":2}]',
    '[{"procedure_id":1}],[{"procedure_id":"\\"","quantity":""}]]',
    '[{"procedure_id":1}],[{"procedure_id":"\\u0022","quantity":""}]]',
    '[{"procedure_id":1},]',
    "[{'procedure_id':1}]",
    "[{procedure_id:1}]",
    '[{"procedure_id":01}]',
    '[{"procedure_id":+1}]',
    '[{"procedure_id":NaN}]',
    '[{"procedure_id":"a\tb"}]',
    '{"procedure_id":1}',
    '"[1]"',
    ' \n[ {"procedure\\u005fid" : "\\u0031"} ]\t',
    '["{\\"procedure_id\\":6}", "{\\u0022procedure_id\\u0022:6}", "{\'procedure_id\':6}", ""]',
    '[{"note":"ends in \\\\","procedure_id":1}]',
    '[{"procedure_id":1e1,"quantity":100e-2},{"procedure_id":-0,"quantity":"-0"}]',
    '[{"procedure_id":"1\\n"},{"procedure_id":"\\t1"},{"procedure_id":"١"},{"quantity":"1_0"}]',
    '[{"procedure_id":-9223372036854775808,"quantity":"000000000000000000002147483647"}]',
    '[{"quantity":"x","quantity":null},{"quantity":null,"quantity":"x"},true]',
]

numbers = st.integers(-3, 3) | st.sampled_from(
    [2**31 - 1, 2**31, 2**63 - 1, 2**63, 1.0, 2.5]
)
json_scalars = (
    st.none() | st.booleans() | numbers | st.text(' +-019.e"\\{}[],é', max_size=4)
)
names = st.sampled_from(["procedure_id", "quantity", "Quantity", 'quantity"'])
values = st.recursive(
    json_scalars, lambda v: st.lists(v) | st.dictionaries(names, v), max_leaves=4
)
well_formed_payloads = st.lists(
    st.dictionaries(names, values) | values, max_size=4
).map(json.dumps)


@st.composite
def damaged(draw):
    payload = draw(well_formed_payloads)
    position = draw(st.integers(0, len(payload)))
    return (
        payload[:position]
        + draw(st.text('[]{},:"\\ 1', max_size=2))
        + payload[position + 1 :]
    )


def assert_matches_python_parser(spark, payloads):
    expected = [
        (
            request_id,
            position,
            *(None if v is INVALID else v for v in fields),
            INVALID in fields,
        )
        for request_id, payload in enumerate(payloads)
        for position, fields in enumerate(
            parse_payload_elements(payload) or [], start=1
        )
    ]
    requests_df = make_df(
        spark, "request_id long, payload string", list(enumerate(payloads))
    )
    assert to_multiset(parse_payload(requests_df.repartition(1))) == to_multiset(
        expected
    )


def test_edge_case_payloads(spark):
    assert_matches_python_parser(
        spark, [None, "", *EDGE_CASE_PAYLOADS, json.dumps([{"procedure_id": 1}] * 900)]
    )


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(well_formed_payloads | damaged(), min_size=40, max_size=60))
def test_generated_payloads(spark, payloads):
    assert_matches_python_parser(spark, payloads)
