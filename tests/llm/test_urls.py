"""Test URL filtering against brute-force matching of every rule and URL. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

import pytest

from botsieve.llm.urls import RULE_SCHEMA, index_rules, judge_urls
from tests.llm.support import (
    assert_no_python_udfs,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, physical_plan


@pytest.mark.parametrize("index_is_small", [True, False])
def test_indexed_rule_lookup_matches_brute_force(spark, request, index_is_small):
    if not index_is_small:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(7)

    def generate_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    urls = [
        (
            generate_string("ab.-", 6),
            rng.choice(["", "/" + generate_string("aB/.+($\\", 5)]),
        )
        for _ in range(1500)
    ]
    patterns = [
        (
            generate_string("aab.-*", 4),
            rng.choice(["", "/" + generate_string("aB/.+($\\*", 3)]),
        )
        for _ in range(120)
    ]
    rules = [
        (*pattern, rng.choice(["allow", "block"]), -pattern[0].count("*"))
        for pattern in patterns
    ]

    def build_expected_row(host, path):
        matching_rules = [
            (
                priority,
                len(host_pattern + path_prefix),
                verdict,
                host_pattern + path_prefix,
            )
            for host_pattern, path_prefix, verdict, priority in rules
            if fnmatchcase(f".{host}", f"*.{host_pattern}")
            and fnmatchcase(path, f"{path_prefix}*")
        ]
        *_, verdict, rule = max(matching_rules, default=("unsure", None))
        return host, path, rule, verdict

    pages_df = with_conflicting_columns(
        create_df(
            spark, [(f"http://{host}{path}?q",) for host, path in urls], "url STRING"
        )
    )
    result = judge_urls(
        pages_df,
        create_df(spark, [*rules, *rules[:5], (None, "/", "block", 9)], RULE_SCHEMA),
        "unsure",
    )
    assert_no_python_udfs(result)
    assert (
        "Join" not in physical_plan(result)
    ) == index_is_small and " AS slots" not in physical_plan(result)
    assert result.filter("verdict = 'block'").count() == sum(
        build_expected_row(*url)[3] == "block" for url in urls
    )
    result = result.toArrow()
    assert_columns_preserved(result)
    assert_same_rows(
        result.select(["host", "path", "rule", "verdict"]),
        [build_expected_row(*url) for url in urls],
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    rules = [
        ("shop.example.com", "/en/"),
        ("*shop.com", "/rare"),
        ("*^ads^*", None),
        ("*", "/x*"),
    ]
    tokens_df = create_df(
        spark,
        9 * [("com",), ("example",)] + 5 * [("en",)] + 2 * [("shop",)],
        "token STRING",
    )
    index = index_rules(
        create_df(spark, [(*rule, "block", None) for rule in rules], RULE_SCHEMA),
        tokens_df,
    )
    expected = [
        ("shop.example.com/en/", "shop"),
        ("*shop.com/rare", "com"),
        ("*^ads^*", "ads"),
        ("*/x*", ""),
    ]
    assert_same_rows(index.rows.select("rule", "token"), expected)


def test_empty_rules_return_default_verdict(spark):
    result_df = judge_urls(
        create_df(spark, [("http://A.org/b",), (None,)], "url STRING"),
        create_df(spark, [], RULE_SCHEMA),
    )
    assert_same_rows(
        result_df.drop("url", "priority"),
        [("a.org", "/b", None, "allow"), ("", "", None, "allow")],
    )
