"""Compare indexed URL rule matching with a brute-force reference, using synthetic URLs."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from pulsegrid.llm.url_filters import index_rules, apply_url_rules
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    get_preserved_columns,
    add_conflicting_columns,
)
from tests.support import values

PAGES = "page_id long, url string"
RULE_COLUMNS = "verdict string, host string, path string"
RULES = [
    ("allow", "test", "/"),
    ("block", "Example.test", "/en/"),
    ("allow", "www.example.test", "/en/"),
    ("allow", "www.example.test", "/en/"),
    ("block", "ad*.invalid", None),
    ("allow", "shop.test", "/e"),
    ("block", "shop.test", "/e"),
    ("block", None, "/*/a.b+(c)"),
    ("block", "*", "*x*y*z"),
    ("allow", "é.test", "/é"),
]


def judged(url):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|$", url or "").groups("")
    host, matches = host.encode().lower().decode(), []
    for verdict, rule_host, rule_path in RULES:
        rule = (rule_host or "*").lower(), rule_path or ""
        host_re, path_re = (re.escape(part).replace(r"\*", ".*") for part in rule)
        if re.fullmatch(rf"(.*\.)?{host_re}", host, re.DOTALL) and re.match(
            path_re, path, re.DOTALL
        ):
            matches.append(
                (-len("".join(rule)), verdict == "allow", "".join(rule), verdict)
            )
    *_, rule, verdict = min(matches, default=(None, "allow"))
    return url, host, path, rule, verdict


def test_matches_brute_force(frame):
    rng = random.Random(0)
    labels = [
        "www",
        "WWW",
        "example",
        "notexample",
        "shop",
        "ads",
        "bad",
        "é",
        "É",
        "test",
    ]
    suffixes = ["test", "invalid", "test:80"]
    segments = [
        "en",
        "EN",
        "english",
        "é",
        "a.b+(c)",
        "aXb+(c)",
        "x",
        "yz",
        "zyx",
        "",
        "\n",
    ]

    def generate_url():
        host = [*rng.choices(labels, k=rng.randrange(3)), rng.choice(suffixes)]
        path = "".join(
            f"/{segment}" for segment in rng.choices(segments, k=rng.randrange(4))
        )
        return f"https://{'.'.join(host)}{path}{rng.choice(['', '?u=http://shop.test/e', '#/en/'])}"

    urls = [generate_url() for _ in range(4000)] + [
        None,
        "",
        "example.test/en/",
        "://",
        "a://shop.test/e",
    ]
    urls += ["http://www.example.test/en/", f"http://example.test/en/{'a/' * 50_000}"]
    result = apply_url_rules(frame(PAGES, enumerate(urls)), frame(RULE_COLUMNS, RULES))
    actual = values(result, "url", "host", "path", "rule", "verdict")
    assert Counter(actual) == Counter(map(judged, urls))
    assert len({row[3] for row in actual}) == 9


def test_rule_is_indexed_by_least_frequent_complete_token(frame):
    counts = [
        ("host", "test", 90),
        ("host", "shop", 7),
        ("path", "en", 50),
        ("path", "ca", 1),
    ]
    frequencies = frame("part string, word string, group_size long", counts)
    frequencies = frequencies.withColumn("token", xxhash64("part", "word"))
    catch_all = frame("group_size long", [(100,)]).withColumn(
        "token", xxhash64(lit(""))
    )
    frequencies = frequencies.unionByName(catch_all, allowMissingColumns=True)
    patterns = [("shop.test", "/en/ca"), ("*shop.test", "/en/"), ("*", "/ca")]
    rules = [("block", *pattern) for pattern in patterns]
    index = index_rules(frame(RULE_COLUMNS, rules), frequencies)
    assert values(index, "word", by="group_size") == ["shop", "en", None]


def test_handles_empty_inputs_and_preserves_extra_columns(frame):
    pages = add_conflicting_columns(frame(PAGES, [(None, "http://shop.test/e")] * 2))
    result = apply_url_rules(pages, frame(RULE_COLUMNS, []), default="block")
    assert values(result, "rule", "verdict") == [(None, "block")] * 2
    assert get_preserved_columns(result) == set(CONFLICTING_COLUMNS) - {"rule", "host"}
    assert apply_url_rules(frame(PAGES, []), frame(RULE_COLUMNS, RULES)).isEmpty()


def test_rejects_unknown_verdict(frame):
    with pytest.raises(Exception, match="unknown verdict: deny"):
        apply_url_rules(frame(PAGES, []), frame(RULE_COLUMNS, [("deny", "test", "/")]))
