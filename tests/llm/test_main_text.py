"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm.main_text import MainTextModel, find_max_subarray
from shopstrata.llm.markup import ParsedPage
from shopstrata.llm.queries import page_texts
from tests.llm.corpora import generate_text, table

PAGES_SCHEMA = "page_id long, html string"
ONE = generate_text(30, 1)
TWO = generate_text(30, 2)
LONG = generate_text(100_000, 3)

CASES = [
    (None, ""),
    ("", ""),
    ("<nav><a href=/>Home</a></nav><footer>Bye</footer>", ""),
    ("plain 1 < 2", "plain 1 < 2"),
    ("plain 1 < 2", "plain 1 < 2"),
    (
        "<P>un<B>bro</B>ken\n &amp;lt; &#233;&#x41;<BR/>next line",
        "unbroken &lt; éA next line",
    ),
    (f"<p>&#{'9' * 5000};", "�"),
    (f'<title>t</title><script>"</p>x"</script><p title="a>b">{ONE}<!-- <p>x -->', ONE),
    (f"<p>{ONE}<script>never ended", ONE),
    (
        f'<article><p>{ONE}<div class="ad-slot">Buy <a>now</a></div><p>{TWO}',
        f"{ONE} {TWO}",
    ),
    (
        f"<article><header><h1>The long title</h1></header><p>{ONE}",
        f"The long title {ONE}",
    ),
    (
        f'<div class="has-sidebar"><main><p>{ONE}</p></main><aside>{TWO}</aside></div>',
        ONE,
    ),
    (
        f'<article><p>{ONE}</article><div id="comments"><article>{TWO} {TWO}</article></div>',
        ONE,
    ),
    (f'<article class="post category-social tag-cookies"><p>{ONE}</article>', ONE),
    (
        f'<div class="page with-sidebar"><p>{ONE}</p><div class=sidebar>{TWO}</div></div>',
        ONE,
    ),
    (
        f'<article class="no-ads has-comments"><p>{ONE}<div class="no-print ad">Buy</div>',
        ONE,
    ),
    (
        f'<article><p>{ONE}<h2 class="section-header">Two</h2><p>{TWO}',
        f"{ONE} Two {TWO}",
    ),
    (
        f'<article><pre>{ONE} <span class="comment"># why</span> {TWO}',
        f"{ONE} # why {TWO}",
    ),
    (
        f'<article><p>{ONE}<p style="color: red; DISPLAY: none">Unseen<p>{TWO}',
        f"{ONE} {TWO}",
    ),
    (f"<article><p>{ONE}</p><video src=a>No player</video><p>{TWO}", f"{ONE} {TWO}"),
    (f"{'<div>' * 20_000}<p>{LONG}", LONG),
]


def extract_texts(model, pages_df):
    return [
        text
        for _, text in sorted(
            pages_df.select("page_id", model.extract("html")).collect()
        )
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-9, 9)))
def test_max_subarray_matches_brute_force(scores):
    sums = [sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)]
    assert sum(scores[i] for i in find_max_subarray(scores)) == max(sums)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("< > / = \" ' <p> </p> <nav> </nav> <main> <!-- &# x".split())
    )
)
def test_parses_malformed_html(fragments):
    page = ParsedPage("".join(fragments), ["main"])
    assert all(token_span.stop < len(page.tokens) for _, token_span in page.elements)


def test_extracts_edge_case_pages_with_and_without_training_data(spark):
    pages_df = table(
        spark,
        [(n, case[0]) for n, case in enumerate(CASES)],
        PAGES_SCHEMA,
        bucket=0,
        text=0,
    )
    for train_df in (pages_df, table(spark, [], PAGES_SCHEMA)):
        model = MainTextModel.fit(train_df)
        assert extract_texts(model, pages_df) == [text for _, text in CASES]
    assert extract_texts(model, pages_df.limit(0)) == []


def test_learned_weights_generalize_to_unlabelled_pages(spark):
    def make_page(page_id, label_tag):
        story = f"<div class=story><p>{generate_text(20, page_id)}</p><p>End.</p></div>"
        story = f"<{label_tag}>{story}</{label_tag}>" if label_tag else story
        return (
            page_id,
            f"<div class=top>{ONE}</div>{story}<div class=talk><p>{TWO} {ONE}</p></div>",
        )

    labelled_df = table(
        spark, [make_page(page_id, "by-hand") for page_id in range(50)], PAGES_SCHEMA
    )
    unlabelled_df = table(
        spark, [make_page(page_id, None) for page_id in range(50, 55)], PAGES_SCHEMA
    )
    expected = [f"{generate_text(20, page_id)} End." for page_id in range(50, 55)]
    assert (
        extract_texts(MainTextModel.fit(labelled_df, ["by-hand"]), unlabelled_df)
        == expected
    )
    assert extract_texts(MainTextModel.fit(unlabelled_df), unlabelled_df) != expected


def test_extracted_corpus_text_matches_article_elements(spark, medium_shop):
    expected = []
    for page in pq.read_table(f"{medium_shop}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(page_texts(spark, medium_shop).collect()) == sorted(expected)
