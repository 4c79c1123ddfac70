"""All hosts and rules are synthetic test data."""

import random
import re

from pyspark.sql.functions import lit

from carebill.llm.urls import apply_url_rules
from tests.support import to_multiset, make_df, listed

RULES_SCHEMA = "host string, path string, verdict string"


def brute_force_verdict(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].replace("A", "a"), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_deeply_nested_rules_match_brute_force(spark, many_partitions):
    rng = random.Random(1)

    def random_host(labels):
        return ".".join(rng.choices(labels, k=rng.randint(1, 4)))

    def random_path():
        return "".join(
            rng.choices(["/x", "/xy", "/", "/é", "/\U0010ffff"], k=rng.randint(0, 4))
        )

    labels = ["a", "ab", "a-b", "É"]
    rules = [
        (random_host(labels), random_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [
        f"x://{random_host([*labels, 'A', ''])}{random_path()}{rng.choice(['', '?/x'])}"
        for _ in range(900)
    ]
    urls += [f"https://a.a/x/{n}" for n in range(400)] + ["https://a/x"] * 50
    urls += [None, "", "a/x", "://", "://a#/x", "x://a/x\n/y", "x://a/" + "x" * 50_000]
    pages_df = make_df(spark, "url string", list(zip(urls)))
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULES_SCHEMA, rules), bare_hosts=False
    )
    assert to_multiset(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == to_multiset([brute_force_verdict(url, rules) for url in urls])


def test_handles_malformed_rules_and_obfuscated_hosts(spark):
    rules = [
        ("Bad.Example", None, "block"),
        ("bad.example", "/ok", "allow"),
        ("good.example", "/", None),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    expected_verdicts = {
        "http://me:pw@BAD.example.:8080": "block",
        "http://www.bad.example/okay": "allow",
        "http://notbad.example/": "review",
        "http://good.example/?to=http://bad.example/": "review",
        None: "review",
    }
    pages_df = make_df(spark, "url string", list(zip(expected_verdicts)))
    name_collision_df = pages_df.withColumns(
        dict.fromkeys(["host", "rule", "verdict", "key"], lit(0))
    )
    result_df = apply_url_rules(
        name_collision_df, make_df(spark, RULES_SCHEMA, rules), default="review"
    )
    assert dict(listed(result_df, "url", "verdict")) == expected_verdicts
    assert sorted(result_df.columns) == [
        "host",
        "key",
        "path",
        "rule",
        "url",
        "verdict",
    ]


def test_handles_empty_pages_or_rules(spark):
    pages_df = make_df(spark, "url string", [("x://a/",)])
    rules_df = make_df(spark, RULES_SCHEMA, [])
    assert listed(apply_url_rules(pages_df, rules_df), "rule", "verdict") == [
        (None, "allow")
    ]
    assert apply_url_rules(
        pages_df.limit(0), make_df(spark, RULES_SCHEMA, [("a", "/", "block")])
    ).isEmpty()
