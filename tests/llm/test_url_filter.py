"""Tests for the Bloom filter cascade and URL verdicts against brute-force rule matching."""

import random
import re

import pytest
from pyspark.sql.functions import array, explode

from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan
from tripyard.llm import equivalent_sql, queries, url_filter
from tripyard.llm.bloom_cascade import BloomCascade
from tripyard.llm.url_filter import apply_url_rules
from tripyard.operators.frames import create_literal_df

RULES = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "x://com",
        "x://com/",
        "x://.net/es/",
        "x://a.net/es",
    ),
    *(
        "x://WWW.Example.COM/en/a",
        "x://a.www.example.com/en/",
        "x://notexample.com/en/",
    ),
    *(
        "x://example.com/EN/",
        "x://a.net?/es/",
        "x://a.net/fr/#b://c.com/",
        "x://a.com:80/",
    ),
    *("x://É.net/fr/\n", f"x://{'a.' * 100_000}net/es/{'b/' * 100_000}"),
]


def brute_force_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return url, host, path, rule, verdict


def test_cascade_is_exact_despite_bloom_filter_false_positives(spark):
    universe = spark.range(20_000).selectExpr("string(id % 5000) AS key")
    member_keys = spark.range(0, 9000, 7).selectExpr("string(id) AS key")
    cascade = BloomCascade.build(member_keys, universe, bits_per_key=3)
    actual = universe.select(explode(cascade.listed(array("key")))).distinct()
    assert len(cascade.levels) > 4
    assert_same_rows(actual, [(str(n),) for n in range(0, 5000, 7)])


@pytest.mark.parametrize("rules_per_cascade", [1000, 25])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, rules_per_cascade):
    monkeypatch.setattr(url_filter, "RULES_PER_CASCADE", rules_per_cascade)
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/".join(["", *rng.choices(["x", "xy", ""], k=rng.randrange(3))])

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(60)
    ]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(500)]
    pages = create_literal_df(spark, zip(urls), "url string")
    actual = apply_url_rules(pages, create_literal_df(spark, rules, RULES))
    assert_same_rows(actual, [brute_force_verdict(url, rules) for url in urls])


def test_url_verdicts_query_matches_sql_without_join_or_shuffle(
    spark, medium_dir, tmp_path
):
    pages = create_literal_df(
        spark,
        [*enumerate(EDGE_CASE_URLS), (None, None)] * 2,
        "page_id long, url string",
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    for data_dir in (medium_dir, str(tmp_path)):
        actual = queries.url_verdicts(spark, data_dir)
        assert_matches_sql(actual, equivalent_sql.URL_VERDICTS, data_dir)
        assert not re.search("Join|Exchange", get_physical_plan(actual))


@pytest.mark.parametrize(
    "rules", [[], [(None, "a", ""), ("allow", None, ""), ("maybe", "a", "")]]
)
def test_uses_default_verdict_without_valid_rules(spark, rules):
    pages = with_conflicting_columns(
        create_literal_df(spark, [("x://a/",), (None,)], "url string")
    )
    rules = create_literal_df(spark, rules, RULES)
    actual = apply_url_rules(pages, rules, default="block").select(
        "host", "rule", "verdict", "row"
    )
    assert_same_rows(
        actual, [("a", None, "block", "mine"), ("", None, "block", "mine")]
    )


def test_empty_input_returns_no_verdicts(spark):
    rules = create_literal_df(spark, queries.URL_RULES, RULES)
    assert (
        apply_url_rules(create_literal_df(spark, [], "url string"), rules).collect()
        == []
    )
