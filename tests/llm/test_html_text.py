import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanstrata.llm import queries
from loanstrata.llm.html_text import BlockModel, extract_main_text, main_text
from loanstrata.llm.min_cut import source_side
from loanstrata.sources.tables import create_small_table
from tests.llm import plain
from tests.support import get_data_dir

# All pages in this module are synthetic test data.
FIRST, SECOND, OTHER = (plain.generate_prose(seed, 45) for seed in range(3))
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World news", "Sport", "About us")
)
STORY = f"<h1>Title</h1><p>{FIRST}<p>Yes<p>{SECOND}</p>"
TEXT = f"Title\n{FIRST}\nYes\n{SECOND}"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS}</nav><main><article>{STORY}</article>"
    f"<section id=comments><article><p>{OTHER}</article></section></main><aside><p>{OTHER}</aside><footer>End.",
    "classes": f'<div class="cookie-notice"><p>{OTHER}</div><div class="page has-sidebar"><div class="postBody">{STORY}'
    f'<div class="ad-slot">{OTHER}</div></div><div id="sidebar"><p>{OTHER}</div></div>',
    "bare": f"<div><ul>{NAV_LINKS}</ul></div><div>{STORY}</div><div><ul>{NAV_LINKS}</ul></div><div>© 2020 All rights reserved.",
    "table": f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{STORY}<tr><td>Sign in</table>",
    "page in a form": f"<form><nav>{NAV_LINKS}</nav><div>{STORY}</div><button>Send</button></form>",
    "form in the article": f"<article>{STORY}<form><label>Your address.</label><select><option>One</select></form>",
    "header in the article": f"<article><header><h1>Title</h1></header><p>{FIRST}<br>Yes<div>{SECOND}</div></article>",
    "unmarked comments": f"<div>{STORY}</div><div><h3>2 Comments</h3><div><h4>Kim</h4><p>{OTHER}</div><p>{OTHER}</div>",
    "afterwords in the article": f"<article>{STORY}<h2>Related stories</h2><p>{OTHER}<h2>Comments (1)</h2><p>{OTHER}",
    "teasers before the article": f"<h2>Most read</h2><ul>{NAV_LINKS}</ul><article>{STORY}</article>",
    "inline adverts": f'<article><h1>Title</h1><p>{FIRST}<span class="ad-label">Buy <b>now</b></span><p>'
    f'<a href="/ads">Yes</a><p>{SECOND}</p><ins class=adsbygoogle>{OTHER}</ins></article>',
}


@given(st.data())
def test_min_cut_cost_matches_brute_force(data):
    terminal_weights = data.draw(st.lists(st.integers(-9, 9), min_size=1, max_size=7))
    node_strategy = st.integers(0, len(terminal_weights) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(node_strategy, node_strategy, st.integers(0, 6)), max_size=14
        )
    )

    def compute_cut_cost(source_nodes) -> int:
        terminal_cost = sum(
            max(0, -weight if node in source_nodes else weight)
            for node, weight in enumerate(terminal_weights)
        )
        return terminal_cost + sum(
            capacity
            for a, b, capacity in edges
            if (a in source_nodes) != (b in source_nodes)
        )

    subsets = (
        subset
        for size in range(8)
        for subset in itertools.combinations(range(len(terminal_weights)), size)
    )
    assert compute_cut_cost(source_side(terminal_weights, edges)) == min(
        map(compute_cut_cost, subsets)
    )


@pytest.fixture(scope="module")
def fitted(spark) -> BlockModel:
    return BlockModel.fit(
        spark.read.parquet(f"{get_data_dir('sf0.001')}/pages.parquet")
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(fitted, layout):
    assert fitted != BlockModel()
    assert (
        main_text(LAYOUTS[layout], BlockModel())
        == main_text(LAYOUTS[layout], fitted)
        == TEXT
    )


def test_strips_markup_and_decodes_html_entities():
    page = (
        "<!DOCTYPE html><title>No</title><ARTICLE><p title='a > b'>A &amp;lt; <b>B</b>old&#33;\n\t&nbsp; 1 < 2"
        "<script>'</p>'</script><!-- <p>no --><span hidden><span>no</span>no</span> end</div></p><p>cut <a href='"
    )
    assert main_text(page, BlockModel()) == "A &lt; Bold! 1 < 2 end\ncut"


def test_preserves_sections_of_article_about_comments():
    page = f"<article><h1>Comments</h1><p>{FIRST}<h2>Comments</h2><p>{SECOND}<h2>Strings</h2><p>{OTHER}</article>"
    assert (
        main_text(page, BlockModel())
        == f"Comments\n{FIRST}\nComments\n{SECOND}\nStrings\n{OTHER}"
    )


def test_extracts_untitled_article_after_teasers():
    assert (
        main_text(
            f"<h2>Most read</h2><ul>{NAV_LINKS}</ul><article><p>{FIRST}</article>",
            BlockModel(),
        )
        == FIRST
    )


def test_drops_isolated_link_but_keeps_link_between_content_blocks():
    link = "<p><a href=x>Source</a></p>"
    assert main_text(f"<article>{link}</article>", BlockModel()) == ""
    assert (
        main_text(f"<article><p>{FIRST}</p>{link}<p>{SECOND}", BlockModel())
        == f"{FIRST}\nSource\n{SECOND}"
    )


def test_sample_pages_match_reference_extraction(spark):
    expected = {
        (page["page_id"], page["url"], plain.extract_article_text(page["html"]))
        for page in plain.load_sample_rows("pages")
    }
    actual = queries.page_texts(spark, get_data_dir("sf0.001")).collect()
    assert {row[:3] for row in actual} == expected and all(
        row.n_chars == len(row.text) for row in actual
    )


def test_handles_edge_case_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        "<<<": "",
        "<nav>Menu": "",
        FIRST: FIRST,
        "<div>" * 20_000 + FIRST: FIRST,
    }
    expected_by_page |= {
        "<article>" + "<p>Line." * 20_000: "\n".join(["Line."] * 20_000),
        "<main>&#" + "9" * 5000: "�",
    }
    pages_df = create_small_table(
        spark,
        [(page, "old") for page in [*expected_by_page, FIRST]],
        "html string, text string",
    )
    actual = extract_main_text(pages_df, BlockModel()).collect()
    assert len(actual) == len(expected_by_page) + 1 and dict(actual) == expected_by_page
    assert extract_main_text(pages_df.limit(0)).isEmpty()
