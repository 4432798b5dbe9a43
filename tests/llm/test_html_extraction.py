"""Tests that extraction removes repeated site templates and boilerplate markup while preserving the article."""

import random

import pytest

from feedmill.llm import frames
from feedmill.llm.dom import parse_page
from feedmill.llm.html_extraction import extract_main_text, build_site_style_tree
from tests.helpers import create_df, collect_rows, collect_sorted_tuples
from tests.llm.corpus import generate_text, with_clashing_columns

SCHEMA = "page_id long, url string, html string"

# The malformed markup is synthetic.
EXTRACTION_CASES = {
    "<p>a &amp;lt; <b>b</b>c&nbsp;&#233;\n d<br>e<p>f": ["a &lt; bc é d e", "f"],
    "<head><title>t</title><script>'</p>'</script><style>p{}</style></head>x<!-- <p>y -->z": [
        "xz"
    ],
    "<P title='a>b'>1 < 2 <3</P></div></b>tail<script>never closed": [
        "1 < 2 <3",
        "tail",
    ],
    "<ul><li>a<li><b>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f<tr><td>g</table>": list(
        "abcdefg"
    ),
    "<p>a<span hidden>x</span><i style='display: none'>y</i><svg><text>z</text></svg><svg/>b": [
        "ab"
    ],
    "<header><h1>site</h1></header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>c": [
        "a"
    ],
    "<div id=cookieNotice>x</div><div class='post'>a<div class='ad-slot'>y</div>b</div><div id=comments>z": [
        "a",
        "b",
    ],
    "<div class=q>offer</div><article><header><h1>t</h1></header><p>a</p><footer>tags</footer></article>": [
        "t",
        "a",
    ],
    "<form><div class=sidebar-layout><div class=sidebar>s</div><div><h1>title</h1>text</div></div>": [
        "title",
        "text",
    ],
    "<div><a href=/>Home</a> | <a href=/b>News</a></div><div>See <a href=/c>this</a> page</div>": [
        "See this page"
    ],
    f"a&#{'9' * 5000};&#xD800;b": ["a��b"],
    "<nav>only</nav><footer>furniture</footer>": [],
    "<div>" * 20_000 + "deep" + "<a " * 20_000: ["deep"],
}


@pytest.mark.parametrize("html", EXTRACTION_CASES, ids=range(len(EXTRACTION_CASES)))
def test_parses_page_into_text_blocks(html):
    assert [
        block for region, block in parse_page(html, "").blocks if not region.furniture
    ] == EXTRACTION_CASES[html]


def generate_site(n_pages: int) -> list[tuple[str, list[str]]]:
    """Generate (HTML, article blocks) pairs whose markup does not identify the article."""
    rng = random.Random(1)
    header = generate_text(rng, 80)
    ads = [generate_text(rng, 15), generate_text(rng, 15)]
    articles = [
        [
            *[generate_text(rng, 20) for _ in range(rng.randint(1, 4))],
            "The same last line.",
        ]
        for _ in range(n_pages)
    ]
    template = "<div>{}</div><div><p>{}</p><div class=z>{}</div></div><div class=k>Run by the same people.</div>"
    return [
        (template.format(header, "<p>".join(blocks), ads[i % 2]), blocks)
        for i, blocks in enumerate(articles)
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_removes_template_per_host_using_only_entropy(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = generate_site(20)
    pages += [pages[0]] * 30
    urls = ["https://a.example/x", "http://user@A.example:80?y"]
    rows = [(i, urls[i % 2], html) for i, (html, _) in enumerate(pages)] + [
        (99, "http://b.example/", pages[0][0])
    ]
    result_df = extract_main_text(create_df(spark, SCHEMA, rows).repartition(3))
    *texts, (_, other_host_text) = collect_sorted_tuples(
        result_df.select("page_id", "text")
    )
    assert [text for _, text in texts] == ["\n\n".join(blocks) for _, blocks in pages]
    assert other_host_text.endswith("Run by the same people.")


def test_site_style_tree_scores_presentation_and_content(spark):
    rows = [
        (i, "https://a.example/", html) for i, (html, _) in enumerate(generate_site(20))
    ]
    *template_nodes, article = collect_rows(
        build_site_style_tree(create_df(spark, SCHEMA, rows)).orderBy("importance")
    )
    assert (article["n_pages"], article["n_styles"]) == (20, 4)
    assert (
        0.3
        < article["presentation"]
        < 0.8
        < article["content"]
        < article["importance"]
        < 1
    )
    assert len(template_nodes) == 4
    assert all(
        node["presentation"] == pytest.approx(0) and node["importance"] < 0.3
        for node in template_nodes
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 100_000)
    rows = [
        (1, None, "<p>😀é"),
        (2, "nonsense", None),
        (3, "", ""),
        (4, "http://c.example", f"<p>{long_text}"),
    ]
    rows += [
        (None, "http://d.example", f"<!-- {n} --><p>One article everywhere")
        for n in (1, 1, 2, 3)
    ]
    result_df = extract_main_text(
        with_clashing_columns(create_df(spark, SCHEMA, rows)).selectExpr(
            "*", "1 as text"
        )
    )
    expected = [(None, "One article everywhere")] * 4 + [
        (1, "😀é"),
        (2, ""),
        (3, ""),
        (4, long_text),
    ]
    assert collect_sorted_tuples(
        result_df.select("page_id", "text", "n_chars", "page")
    ) == [(*row, len(row[1]), "mine") for row in expected]
    assert extract_main_text(create_df(spark, SCHEMA, [])).count() == 0
