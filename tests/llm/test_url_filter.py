"""All hosts and URLs in these tests are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, format_string

from flatworth.llm.bloom_cascade import BloomCascade, unpack_hash_pairs, key_hash
from flatworth.llm.url_filter import apply_url_rules
from flatworth.session import create_local_df
from tests.llm.support import (
    PAGE_SCHEMA,
    assert_extra_columns_preserved,
    collect_by_id,
    add_conflicting_columns,
)
from tests.support import final_plan

RULE_SCHEMA = "host string, path string, verdict string"


def create_pages_df(spark, urls):
    return create_local_df(
        spark, [(i, url, None) for i, url in enumerate(urls)], PAGE_SCHEMA
    )


def test_multilevel_bloom_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(60_000).select(
        "id", format_string("key-%d", "id").alias("key")
    )
    cascade = BloomCascade.build(
        universe_df.where("id < 3000"), universe_df, min_bits=1024
    )
    table = universe_df.select("id", key_hash(col("key")).alias("hash")).toArrow()
    assert (
        cascade.contains(unpack_hash_pairs(table["hash"].combine_chunks()))
        == (table["id"].to_numpy() < 3000)
    ).all()
    assert len(cascade.levels) >= 4
    assert sum(level.words.nbytes for level in cascade.levels) < 3 * 3000


def test_bloom_cascade_enforces_max_bytes(spark):
    keys_df = spark.range(5000).select(col("id").cast("string").alias("key"))
    with pytest.raises(ValueError, match="outgrow"):
        BloomCascade.build(keys_df, keys_df, max_bytes=1000)


def test_verdicts_match_brute_force(spark):
    rng = random.Random(3)

    def generate_host_path():
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "de", "f"], k=rng.randint(2, 4))
        )
        return host, "".join(rng.choices(["/", "/x", "/xy/"], k=rng.randint(0, 3)))

    rules = {generate_host_path(): rng.choice(["allow", "block"]) for _ in range(300)}
    host_paths = [generate_host_path() for _ in range(3000)]
    pages_df = create_pages_df(
        spark, [f"https://{host.upper()}{path}?q=/x" for host, path in host_paths]
    )
    rules_df = create_local_df(
        spark, [(*key, verdict) for key, verdict in rules.items()], RULE_SCHEMA
    )
    result_df = apply_url_rules(pages_df, rules_df, default="unlisted")
    assert not any(node in final_plan(result_df) for node in ("Join", "Exchange"))
    for page_id, row in collect_by_id(result_df, "page_id").items():
        host, path = host_paths[page_id]
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            longest_match and "".join(longest_match),
        )
        assert row.verdict == rules.get(longest_match, "unlisted")


def test_handles_edge_case_urls_and_rules(spark):
    rules = [("NET", "/", "block"), ("net", "/", "allow"), ("ok.net", None, "allow")]
    rules += [(None, "/", "block"), ("x", "/", None)]
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/": ("", "", None, "allow"),
        "http://A.Net": ("a.net", "", None, "allow"),
        "http://É.NET/\nB#c": ("É.net", "/\nB", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "://www.ok.net?u=http://b.net/": ("www.ok.net", "", "ok.net", "allow"),
        "http://x/" + "y" * 100_000: ("x", "/" + "y" * 100_000, None, "allow"),
    }
    pages_df = create_pages_df(spark, expected)
    rows = apply_url_rules(
        add_conflicting_columns(pages_df.union(pages_df)),
        create_local_df(spark, rules, RULE_SCHEMA),
    ).collect()
    assert len(rows) == 2 * len(expected)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url] for row in rows
    )
    assert_extra_columns_preserved(rows, replaced=("host",))


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="a.orgdocs"):
        apply_url_rules(
            create_pages_df(spark, []),
            create_local_df(spark, [("a.org", "docs", "block")], RULE_SCHEMA),
        )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            create_pages_df(spark, []),
            create_local_df(spark, [("net", "/", "block")], RULE_SCHEMA),
        ).collect()
        == []
    )
    (row,) = apply_url_rules(
        create_pages_df(spark, ["http://a.net/"]),
        create_local_df(spark, [], RULE_SCHEMA),
    ).collect()
    assert (row.rule, row.verdict) == (None, "allow")
