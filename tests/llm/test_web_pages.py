"""Tests for main text extraction and URL filtering. All pages, comments and hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from airshed.llm.html_blocks import extract_text_blocks
from airshed.llm.html_extraction import extract_main_text
from airshed.llm.queries import URL_RULES
from airshed.llm.shrinkage import NestedRates
from airshed.llm.url_filter import filter_urls, outcomes_from_documents
from airshed.operators.reshape import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    make_labels_df,
    with_conflicting_columns,
)

ARTICLE_TEXT = " ".join(
    ["The river rose through the night and the town moved its boats."] * 4
)
MENU_HTML = "<ul>" + '<li><a href="/x">Section' * 4 + "</ul>"
PAGE_CASES = [
    (None, ""),
    ("", ""),
    (f"<nav>{MENU_HTML}</nav><footer>{ARTICLE_TEXT}</footer>", ""),
    (
        f"""<!DOCTYPE html><title>Tab</title><script>var t = "</p>";</script><style>p{{}}</style>
        <body class="has-sidebar"><header>Site name</header><nav>{MENU_HTML}</nav><!-- <p>no</p> -->
        <div class="cookie-bar">{ARTICLE_TEXT}</div><ARTICLE><header><h1>Flood</h1></header>
        <p><b>{ARTICLE_TEXT}<br><p>Fish &amp; <i>ch</i>ips,\n\t &#233;&lt;b&gt; 1 < 2
        <p title="a>b">Yes.</p>
        <div class="ad">{ARTICLE_TEXT}</div><form><label>Your name</label></form>
        <section id="comments"><article><p>{ARTICLE_TEXT}</p></article></section></ARTICLE>
        <aside>{ARTICLE_TEXT}</aside><div>{ARTICLE_TEXT}</div><footer>&copy; Nobody</footer>""",
        f"Flood\n{ARTICLE_TEXT}\nFish & chips, é<b> 1 < 2\nYes.",
    ),
    (
        f'<div>{MENU_HTML}</div><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT} <a href="/">See this.</a></p><div>{MENU_HTML}</div>',
        f"{ARTICLE_TEXT}\n{ARTICLE_TEXT} See this.",
    ),
    (
        f"""<form id="page"><nav>{MENU_HTML}</nav><article><h1>Flood</h1><p>{ARTICLE_TEXT}</p></article>
        <div id="comments"><article>{ARTICLE_TEXT}</article></div><label>{ARTICLE_TEXT}</label></form>""",
        f"Flood\n{ARTICLE_TEXT}",
    ),
    ("<main>" + f"<div><p>{ARTICLE_TEXT}" * 5000, "\n".join([ARTICLE_TEXT] * 5000)),
]


def make_pages_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


def test_extracts_only_main_text_from_unseen_layouts(spark):
    cases = [*enumerate(PAGE_CASES), (None, PAGE_CASES[3]), (None, PAGE_CASES[3])]
    extracted_df = extract_main_text(
        make_pages_df(spark, [(i, None, html) for i, (html, _) in cases])
    )
    assert_same_rows(extracted_df, [(i, None, text) for i, (_, text) in cases])


@pytest.mark.parametrize(
    "broken",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<![x",
        "<script ",
        "</div>",
        "<div>",
        "&#" + "9" * 500,
        "<a/",
    ],
    ids=lambda markup: markup[:9],
)
def test_preserves_text_before_repeated_malformed_markup(broken):
    assert extract_text_blocks("<p>kept</p>" + broken * 20_000)[0].text == "kept"


def test_longest_matching_url_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/X?q=/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("x://org/fr/a://b.net/", "org", "/fr/a://b.net/", "org/fr/", "allow"),
        ("https://example.com/de", "example.com", "/de", None, "allow"),
        ("https://a.net?to=/", "a.net", "", None, "allow"),
        ("https://É.planet/\n", "É.planet", "/\n", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    empty_outcomes_df = create_small_dataframe(spark, [], "url string, quality double")
    pages_df = make_pages_df(spark, [(None, url, None) for url, *_ in cases])
    verdicts_df = filter_urls(pages_df, empty_outcomes_df, URL_RULES)
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"), [c[1:] for c in cases]
    )


def test_sparse_hosts_inherit_domain_reputation(spark):
    outcomes = [
        (f"http://h{n % 5}.spam.co.uk/", float(n % 20 == 0)) for n in range(200)
    ]
    outcomes += [
        (f"http://h{n % 5}.good{n % 7}.co.uk/", float(n % 19 > 0)) for n in range(900)
    ]
    outcomes += [
        ("http://unlucky.good1.co.uk/", 0.0),
        ("http://good1.co.uk/", None),
        (None, 1.0),
    ]
    expected = {
        "user@h1.spam.co.uk:8080": "block",
        "unseen.spam.co.uk": "block",
        "h1.good1.co.uk": "allow",
        "unlucky.good1.co.uk": "allow",
        "unseen.example": "allow",
        "10.0.0.1": "allow",
    }
    verdicts_df = filter_urls(
        make_pages_df(spark, [(0, f"https://{host}/", None) for host in expected]),
        create_small_dataframe(spark, outcomes, "url string, quality double"),
    )
    assert_same_rows(verdicts_df.select("host", "verdict"), expected.items())


def test_fit_recovers_prior_strength_of_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    rates = rng.beta(4, 16, 600)
    rows = [
        (h, float(rng.random() < rates[h])) for h in range(600) for _ in range(h % 60)
    ]
    outcomes_df = create_small_dataframe(spark, rows, "host long, bad double")

    model = NestedRates.fit(outcomes_df, ["host"], col("bad"))

    assert model.strengths[0] == pytest.approx(20, rel=0.3)
    estimates_df = model.with_posterior(
        outcomes_df.groupBy("host").agg(avg("bad").alias("raw"))
    )
    errors = [
        (r.host_rate - rates[r.host], r.raw - rates[r.host])
        for r in estimates_df.collect()
    ]
    posterior_mse, raw_mse = np.square(errors).mean(axis=0)
    assert posterior_mse < 0.5 * raw_mse


def test_page_inherits_label_from_matching_document(spark):
    docs_df = make_documents_df(
        spark,
        [(1, f"Hello\n {ARTICLE_TEXT}"), (2, "Unlabelled text"), (3, ""), (4, None)],
    )
    page_texts = [
        ("a", f"Flood\n{ARTICLE_TEXT}"),
        ("b", "Unlabelled text"),
        ("c", ""),
        ("d", "Hello"),
    ]
    outcomes_df = outcomes_from_documents(
        create_small_dataframe(spark, page_texts, "url string, text string"),
        docs_df,
        make_labels_df(spark, [(1, 0), (3, 1), (4, 1)]),
    )
    assert_same_rows(outcomes_df, [("a", 0.0)])
