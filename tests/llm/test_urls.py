import random

from pyspark.sql.functions import col, concat, lit

from emberbook.llm.bloom_cascade import BloomCascade
from emberbook.llm.jobs import url_verdicts
from emberbook.llm.urls import apply_url_rules
from emberbook.session import local_table
from tests.helpers import assert_same_rows
from tests.llm.samples import get_executed_plan

RULES_SCHEMA = "host string, path string, verdict string"
URL_CASES = {
    "ftp://WWW.Example.com/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://net/es/://com/": ("net", "/es/://com/", "net/es/", "block"),
    "http://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
    "http://a.spam-farm.example.org": ("a.spam-farm.example.org", "", None, "block"),
    "http://spam-farm.example.com/": ("spam-farm.example.com", "/", "com/", "allow"),
    "file:///com/": ("", "/com/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_job_matches_reference_sql_without_join_or_shuffle(corpus):
    verdicts_df = url_verdicts(corpus.spark, str(corpus.folder))
    assert not any(
        node in get_executed_plan(verdicts_df)
        for node in ("Join", "Exchange", "Python", "html")
    )
    assert_same_rows(verdicts_df.collect(), corpus.sql("url_verdicts"))


def test_job_handles_edge_case_urls(make_corpus):
    long_url_parts = "a." * 5000 + "net", "/es/" + "b/" * 50_000
    cases = URL_CASES | {
        "http://" + "".join(long_url_parts): (*long_url_parts, "net/es/", "block")
    }
    expected = [(i, *result) for i, result in enumerate(cases.values())]
    assert_same_rows(make_corpus(pages=enumerate(cases)).run(url_verdicts), expected)


def test_bloom_cascade_is_exact_despite_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select("id", concat(lit("k"), "id").alias("key"))
    members_df = universe_df.where("id % 11 = 0")
    cascade = BloomCascade.of(members_df, universe_df, 60_000)
    assert len(cascade.levels) > 2
    assert (
        universe_df.where(cascade.levels[0].might_contain(col("key"))).count()
        > members_df.count()
    )
    assert universe_df.where(
        cascade.contains(col("key")) != (col("id") % 11 == 0)
    ).isEmpty()
    assert (
        sum(8 * len(level.words) for level in cascade.levels) < 2 * members_df.count()
    )


def test_multi_pass_rule_lookup_matches_brute_force(spark):
    rng = random.Random(3)

    def random_url_parts(depth):
        host = ".".join(
            rng.choices(["a", "bb", "c", "dd", "e"], k=rng.randint(2, depth))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, depth)))

    rules = [(*random_url_parts(3), rng.choice(["allow", "block"])) for _ in range(60)]
    blocked_hosts = [random_url_parts(3)[:1] for _ in range(10)]
    pages = [random_url_parts(4) for _ in range(600)]

    def reference_verdict(host, path):
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        is_blocked = any(
            f".{host}".endswith(f".{domain}") for (domain,) in blocked_hosts
        )
        return (
            max(matches)[2:] if matches else (None, "block" if is_blocked else "allow")
        )

    pages_df = local_table(
        spark, "url string", [(f"http://{host}{path}",) for host, path in pages]
    )
    rule_dfs = local_table(spark, RULES_SCHEMA, rules), local_table(
        spark, "host string", blocked_hosts
    )
    rows = (
        apply_url_rules(pages_df, *rule_dfs, entries_per_pass=40).drop("url").collect()
    )
    assert_same_rows(rows, [(*page, *reference_verdict(*page)) for page in pages])


def test_handles_invalid_rules_column_collisions_and_empty_input(spark):
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", None, "block"),
        ("a", "/", "ban"),
    ]
    extra_cols = {name: lit("old") for name in ("Host", "verdict", "key", "_best")}
    pages_df = local_table(spark, "url string", [("http://a/",)]).withColumns(
        extra_cols
    )
    row = apply_url_rules(
        pages_df, local_table(spark, RULES_SCHEMA, invalid_rules)
    ).first()
    assert (row.host, row.rule, row.verdict) == ("a", None, "allow")
    assert row.key == row["_best"] == "old"
    assert apply_url_rules(
        pages_df.limit(0), local_table(spark, RULES_SCHEMA, [("a", "/", "block")])
    ).isEmpty()
