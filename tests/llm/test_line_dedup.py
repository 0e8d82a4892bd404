"""Tests for per-host boilerplate line removal, checked against a brute-force Python implementation."""

import random
from collections import Counter

from nearpass.llm.line_dedup import strip_boilerplate, strip_page_boilerplate, url_host
from tests.llm.corpora import SCHEMAS, with_conflicting_columns
from tests.tables import make_df, records, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, host string, text string"


def brute_force_line_dedup(pages, max_ratio, min_pages):
    page_counts = Counter(host for _, host, _ in pages)
    doc_freq = Counter(
        (host, line)
        for _, host, text in pages
        for line in {*map(str.strip, (text or "").split("\n"))}
    )

    def should_keep(host, line):
        return not (
            host
            and line
            and doc_freq[host, line] >= min_pages
            and doc_freq[host, line] / page_counts[host] > max_ratio
        )

    for page_id, host, text in pages:
        lines = text.split("\n") if text else []
        kept_lines = [line for line in lines if should_keep(host, line.strip())]
        yield page_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_strip_boilerplate_matches_brute_force(spark, without_broadcasts):
    rng = random.Random(0)

    def make_line():
        return rng.choice(["", " ", "{}", " {}\r", "{}\t"]).format(
            int(rng.expovariate(0.15))
        )

    hosts = ["big"] * 6 + ["a", "b", "c", None]
    pages = [
        (n, rng.choice(hosts), "\n".join(make_line() for _ in range(n % 25)) or None)
        for n in range(300)
    ]
    pages += [pages[7], (300, "lone", "one\ntwo")]
    cleaned_df = strip_boilerplate(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages)), 0.2, 2
    )
    expected = sorted(brute_force_line_dedup(pages, 0.2, 2))
    assert (
        collect_sorted_tuples(cleaned_df, "page_id", "text", "n_lines", "n_dropped")
        == expected
    )
    assert (
        0 < sum(row[3] for row in expected)
        and cleaned_df.first()["_spare0"] == "own _spare0"
    )


def test_keeps_lines_at_ratio_threshold_and_counts_once_per_page(spark):
    texts = (
        ["at\nover\nonce\nonce\nonce\nonce"] + ["at\nover"] * 2 + ["over"] + [""] * 8
    )
    cleaned_df = strip_boilerplate(
        make_df(
            spark, PAGES_SCHEMA, [(n, "site", text) for n, text in enumerate(texts)]
        ),
        0.25,
        3,
    )
    assert collect_sorted_tuples(cleaned_df, "page_id", "text")[:4] == [
        (0, "at" + "\nonce" * 4),
        (1, "at"),
        (2, "at"),
        (3, ""),
    ]


def test_defaults_remove_rotating_boilerplate_but_preserve_content_and_small_hosts(
    spark,
):
    # Synthetic pages. The large host rotates 8 menus, 40 ads and 50 footers, and has each quote on 3 of its 600 pages.
    html = "<nav>menu {}</nav><div>ad {}</div><p>own {}</p><p>quote {}</p><footer>footer {}</footer>"
    large_host_pages = [
        (n, f"//large.example/{n}", html.format(n % 8, n % 40, n, n // 3, n % 50))
        for n in range(600)
    ]
    small_host_pages = [
        (n, f"//small.example/{n}", "<nav>menu 0</nav>") for n in (600, 601)
    ]
    cleaned_df = strip_page_boilerplate(
        make_df(spark, SCHEMAS["pages"], large_host_pages + small_host_pages)
    )
    expected = [(n, f"own {n}\nquote {n // 3}", 3) for n in range(600)] + [
        (600, "menu 0", 0),
        (601, "menu 0", 0),
    ]
    assert collect_sorted_tuples(cleaned_df, "page_id", "text", "n_dropped") == expected


def test_strips_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(60_000))
    cleaned_df = strip_boilerplate(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(n, "site", f"{boilerplate}\nown {n}") for n in range(3)],
        )
    )
    assert collect_sorted_tuples(cleaned_df, "text", "n_dropped") == [
        (f"own {n}", 60_000) for n in range(3)
    ]


def test_html_is_split_into_lines_and_filtered_per_host(spark):
    html = '<!DOCTYPE html><script>a="</p>"</script><li><a href="/">Home</a></li><!-- x --><P>1 < <b>{}</b><br>'
    pages = [(n, f"https://Shop.example/{n}", html.format(n)) for n in range(3)] + [
        (3, "//b.example", html.format(3))
    ]
    cleaned_df = strip_page_boilerplate(make_df(spark, SCHEMAS["pages"], pages))
    assert collect_sorted_tuples(cleaned_df, "page_id", "text") == [
        (0, "1 < 0"),
        (1, "1 < 1"),
        (2, "1 < 2"),
        (3, "Home\n1 < 3"),
    ]


def test_extracts_host_from_url(spark):
    hosts = {
        "HTTP://me@A.example:80/b@c": "a.example",
        "ftp://[::1]:2/": "[::1]",
        "//b?": "b",
        "b/c": None,
        None: None,
    }
    actual = records(
        make_df(spark, "url string", [(url,) for url in hosts]).select(
            "url", url_host("url").alias("host")
        )
    )
    assert {row["url"]: row["host"] for row in actual} == hosts
