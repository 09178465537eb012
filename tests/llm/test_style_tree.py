import math
import re
from collections import Counter, defaultdict
from html import unescape

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, rows, read_input_rows
from touchline.llm import frames, jobs, style_tree
from touchline.llm.outline import read_outline
from touchline.llm.style_tree import extract_main_text
from touchline.operators.combine import create_small_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, htmls, url_template="https://site.example/{}"):
    pages_df = create_small_dataframe(
        spark,
        [(i, url_template.format(i), html) for i, html in enumerate(htmls)],
        PAGE_SCHEMA,
    )
    return [text for _, _, text in sorted(rows(extract_main_text(pages_df)))]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n d<br>e<p>f", ["a bc d e", "f"]),
        ("<P>1 &lt; 2 &amp;amp; 3 < 4&#x21;</P>", ["1 < 2 &amp; 3 < 4!"]),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><p title="a>b">z',
            ["z"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d</div></b>", ["a", "b", "c", "d"]),
        (
            "<p hidden>a</p><p>b<button>c</button><span style='display: none'>d</span><svg/>e<p>f<a href=",
            ["be", "f"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};", ["\ufffd A \ufffd"]),
    ],
    ids=range(7),
)
def test_parses_text_blocks_from_edge_case_html(html, blocks):
    assert read_outline(html).blocks == blocks


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_removes_repeated_site_boilerplate_without_markup_hints(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    articles = [
        [generate_text(20, (i, line)) for line in range(1 + i % 4)] for i in range(30)
    ]
    htmls = [
        f"<div>{generate_text(40, 'welcome')}</div><div><div><p>{'<p>'.join(lines)}<div>{generate_text(9, 'plea')}</div></div>"
        f"<div>{generate_text(30, i % 3)}</div></div><table><tr><td>{generate_text(60, 'terms')}</table>"
        for i, lines in enumerate(articles)
    ]
    assert extract_texts(spark, htmls) == ["\n".join(lines) for lines in articles]
    assert all(
        generate_text(40, "welcome") in text
        for text in extract_texts(spark, htmls, "https://site{}.example/")
    )


def test_removes_varying_boilerplate_using_markup_and_links(spark):
    def make_page(i, opening, closing):
        return (
            f"<form><div class='page has-sidebar'><header>{generate_text(5, (i, 1))}</header>"
            f"<div><a href='/'>{generate_text(6, (i, 2))}</a> | <a href='/'>{generate_text(6, (i, 3))}</a></div>"
            f"{opening}<p>{generate_text(90, i)}<div class='ad-slot'>{generate_text(9, (i, 4))}</div><ul><li>item {i}</ul>{closing}"
            f"<section id='comments'><article>{generate_text(30, (i, 5))}</article></section></div></form>"
        )

    wrappers = [
        ("<article><header><h1>Title {}</h1></header>", "</article>"),
        ("<div><h1>Title {}</h1>", "</div>"),
    ]
    htmls = [
        make_page(i, opening.format(i), closing)
        for i, (opening, closing) in enumerate(wrappers * 3)
    ]
    assert extract_texts(spark, htmls) == [
        f"Title {i}\n{generate_text(90, i)}\nitem {i}" for i in range(6)
    ]


def test_removes_intermittent_notice_and_comments_without_markup_hints(spark):
    def make_page(i, article):
        notice = f"<div>{generate_text(20, 'notice')}</div>" * (i % 2)
        comments = "".join(
            f"<div>{generate_text(25, (i, comment_idx))}</div>"
            for comment_idx in range(i % 3)
        )
        return f"{notice}<div>{generate_text(30, 'top')}</div><div>{article}</div><div>{comments}</div><div>{generate_text(9, 'end')}"

    articles = ["", *(f"Title {i}\n{generate_text(80, i)}" for i in range(1, 40))]
    htmls = [
        make_page(i, text and "<h1>" + text.replace("\n", "</h1><p>"))
        for i, text in enumerate(articles)
    ]
    assert extract_texts(spark, htmls) == articles


def test_keeps_article_elements_with_boilerplate_like_names_unless_repeated(spark):
    def make_article_lines(i):
        return [
            f"Title {i}",
            f"{generate_text(30, i)} at {i}.50 each",
            "Social impact",
            "Related work",
            generate_text(20, -i - 1),
        ]

    def make_page(i, tag):
        title, text, heading, related_heading, related_text = make_article_lines(i)
        text_html = text.replace(f"{i}.50", f"<span class='share-price'>{i}.50</span>")
        return (
            f"<{tag}><h1>{title}</h1><p>{text_html}<span class='ad'>Buy</span><h2 id='social-impact'>{heading}</h2>"
            f"<section id='related-work'><h2>{related_heading}</h2><p>{related_text}</section>"
            f"<div class='social-plea'>{generate_text(12, i % 4)}</div></{tag}>"
        )

    htmls = [make_page(i, ["article", "div"][i // 20]) for i in range(40)]
    assert extract_texts(spark, htmls) == [
        "\n".join(make_article_lines(i)) for i in range(40)
    ]


def test_entropies_and_importances_match_reference_merged_tree(spark):
    htmls = [
        f"<div class=a>{generate_text(9, i % 3)}</div><div class=b><p>{generate_text(20, i)}<p>{generate_text(7, i % 2)}"
        + f"<div class=c>{generate_text(5, i // 4)}</div>" * (i % 3 > 0)
        for i in range(12)
    ]
    pages, (layout_counts, block_counts, content_counts) = list(
        map(read_outline, htmls)
    ), (defaultdict(Counter) for _ in range(3))

    def get_children(page, node):
        return [
            child
            for child, parent in enumerate(page.parents)
            if child and parent == node
        ]

    for page in pages:
        for node, path in enumerate(page.paths):
            layout_counts[path][
                tuple(page.paths[child] for child in get_children(page, node))
            ] += 1
            block_counts[path].update(
                node_blocks := {
                    block
                    for block, owner in zip(page.blocks, page.owners)
                    if owner == node
                }
            )
            content_counts[path].update([frozenset(node_blocks)] if node_blocks else [])

    def compute_metrics(path):
        page_count = layout_counts[path].total()
        block_stats = [
            (n * len(block), math.log(n)) for block, n in block_counts[path].items()
        ]
        total_chars = sum(size for size, _ in block_stats)
        content_entropy = (
            sum(size * entropy for size, entropy in block_stats) / total_chars
            if block_stats
            else None
        )
        layout_entropy = -sum(
            n / page_count * math.log(n / page_count)
            for n in layout_counts[path].values()
        )
        return (
            page_count,
            len(layout_counts[path]),
            layout_entropy,
            content_entropy,
            len(content_counts[path]) / page_count if block_stats else None,
        )

    def compute_diversity(path):
        page_count, _, _, content_entropy, distinct_ratio = compute_metrics(path)
        return (
            0
            if content_entropy is None
            else min(
                1 - content_entropy / max_entropy,
                1 - (1 - distinct_ratio) * page_count / len(pages),
            )
        )

    def score_subtree(page, node):
        """Return the character count and importance of the subtree rooted at this node."""
        _, num_layouts, layout_entropy, *_ = compute_metrics(page.paths[node])
        node_chars = sum(
            len(block)
            for block, owner in zip(page.blocks, page.owners)
            if owner == node
        )
        scores = [
            (node_chars, compute_diversity(page.paths[node]) / max_diversity),
            *(score_subtree(page, child) for child in get_children(page, node)),
        ]
        chars = sum(size for size, _ in scores)
        content_weight = style_tree.ATTENUATION**num_layouts
        return (
            chars,
            (1 - content_weight) * layout_entropy / max_entropy
            + content_weight * sum(size * score for size, score in scores) / chars,
        )

    feature_rows = [
        (0, features) for _, features in style_tree._extract_page_features(htmls)
    ]
    features_df = create_small_dataframe(
        spark,
        feature_rows,
        "site long, features array<struct<path: long, feature: long, chars: int>>",
    )
    paths_df = features_df.selectExpr("site", "explode(features.path) AS path")
    nodes_df = paths_df.selectExpr("path", "xxhash64(site, path) AS node")
    metrics_by_path = dict(
        rows(
            style_tree.build_style_tree(features_df)
            .join(nodes_df, "node")
            .select("path", "measures")
        )
    )
    assert all(
        tuple(metrics_by_path[path].values())
        == pytest.approx(compute_metrics(path), abs=1e-5)
        for path in layout_counts
    )
    max_entropy = math.log(len(pages))
    for page in pages:
        max_diversity = max(map(compute_diversity, page.paths))
        importances = style_tree._compute_importances(
            page,
            [metrics_by_path[path] for path in page.paths],
            [True] * len(page.blocks),
        )
        assert importances == pytest.approx(
            [score_subtree(page, node)[1] for node in range(len(page.paths))], abs=1e-5
        )


def test_keeps_article_duplicated_across_pages(spark):
    def make_page(i, body):
        return f"<div class='ad'>{generate_text(9, i)}</div><article><h1>Title</h1><p>{body}</article>"

    assert (
        extract_texts(spark, [make_page(i, "same") for i in range(5)])
        == ["Title\nsame"] * 5
    )
    bodies = [
        *(generate_text(9, -i) for i in range(20)),
        *["same<ul><li>list</ul>"] * 2,
    ]
    assert (
        extract_texts(spark, [make_page(i, body) for i, body in enumerate(bodies)])[-1]
        == "Title\nsame\nlist"
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    lines = [generate_text(10, i) for i in range(20_000)]
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "bare"),
        (4, None, "<p>" + "<p>".join(lines)),
    ]
    pages += [(5, "http://a.example", "<nav>x</nav><p>twice")] * 2
    result_df = extract_main_text(
        with_conflicting_columns(create_small_dataframe(spark, pages, PAGE_SCHEMA))
    )
    expected_texts = ["", "", "bare", "\n".join(lines), "twice", "twice"]
    assert_same_rows(
        result_df, [(*page[:2], text) for page, text in zip(pages, expected_texts)]
    )
    assert extract_texts(spark, []) == []


def article_of(html):
    blocks = re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1])
    return "\n".join(
        filter(
            None,
            (
                " ".join(unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_main_texts_job_extracts_exact_articles_from_sample_data(spark, medium):
    expected = [
        (page["page_id"], page["url"], article_of(page["html"]))
        for page in read_input_rows(medium, "pages")
    ]
    assert_same_rows(
        jobs.main_texts(spark, medium), [(*page, len(page[2])) for page in expected]
    )


def test_extracts_articles_from_largest_sample_site_without_markup_hints(spark, large):
    pages = read_input_rows(large, "pages")
    [(host, _)] = Counter(page["url"].split("/")[2] for page in pages).most_common(1)
    htmls = [page["html"] for page in pages if page["url"].split("/")[2] == host]
    semantic_tag_pattern = r"<(/?)(nav|article|footer|div class=.*?)>"
    generic_htmls = [
        re.sub(semantic_tag_pattern, r"<\1div>", html).replace("h1>", "p>")
        for html in htmls
    ]
    articles = list(map(article_of, htmls))
    assert extract_texts(spark, generic_htmls) == articles
    assert not set(
        extract_texts(spark, generic_htmls, "https://site{}.example/")
    ) & set(articles)
