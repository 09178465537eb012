"""Tests for HTML parsing. All markup is synthetic, and much of it is intentionally malformed."""

import time

import pytest

from touchline.extraction.markup import Element


def find_texts(html, *selector, **attrs):
    return [
        element.text for element in Element.of_page(html).find_all(*selector, **attrs)
    ]


def test_deeply_nested_element_ends_at_matching_end_tag():
    html = (
        '<div id="x">a' + "<div>" * 3000 + "b" + "</div>" * 3000 + "c</div><div>d</div>"
    )
    assert Element.of_page(html).find("div", id="x").text == "abc"


@pytest.mark.parametrize(
    "start",
    [
        '<td class="big team">',
        "<td class='team'>",
        "<td class=team>",
        '<TD title="a > b" CLASS = "team"\n>',
        "<td x class=team>",
    ],
)
def test_parses_attribute_syntax_variants(start):
    assert find_texts(f"{start}yes</td>", "td", "team") == ["yes"]


@pytest.mark.parametrize(
    "html",
    [
        '<td class="teams">no</td>',
        '<td data-class="team">no</td>',
        '<tdx class="team">no</tdx>',
        '<!-- <td class="team">no</td> -->',
        '<!-- never closed <td class="team">no</td>',
        "<SCRIPT>a = '<td class=\"team\">no</td>'</script>",
        "<p title='<td class=\"team\">no</td>'>",
        '&lt;td class="team"&gt;no',
    ],
)
def test_ignores_partial_matches_and_non_element_text(html):
    assert find_texts(html, "td", "team") == []


def test_text_is_decoded_once_and_trimmed():
    assert find_texts(
        "<p>&nbsp;\n<b>A</b> &amp;lt; &ccaron;&#233;<!-- x --> 1 < 2 </p>", "p"
    ) == ["A &lt; čé 1 < 2"]


def test_out_of_range_character_reference_decodes_to_replacement_character():
    assert find_texts(f"<p>&#{'9' * 5000};&#x110000;</p>", "p") == [
        "\N{REPLACEMENT CHARACTER}" * 2
    ]


def test_tolerates_missing_and_extra_end_tags():
    assert find_texts("</td><td>a<th>b</th><td>c", "td|th") == ["a", "b", "c"]


def test_texts_by_keeps_first_cell_per_key_and_handles_nested_tables():
    flat = '<td n="a">1</td><td>x</td><td n="a">2</td>'
    nested = '<td n="b">3<table><tr><td>4</td></tr></table>5</td>'
    assert Element.of_page(flat).texts_by("td", "n") == {"a": "1"}
    assert Element.of_page(nested + flat).texts_by("td", "n") == {"a": "1", "b": "345"}


def test_missing_element_differs_from_empty_element():
    page = Element.of_page("<p></p>")
    assert page.find("p") and page.find("p").text == ""
    assert not page.find("a") and page.find("a").find("b").text is None


@pytest.mark.parametrize(
    "junk", ["<div ", '<div a="', "<a ", "<script>", "<div>", '="<', "<div a=b "]
)
def test_malformed_markup_is_parsed_in_linear_time(junk):
    start = time.perf_counter()
    page = Element.of_page("</html>" + junk * 50_000)
    assert page.text is not None and not page.find("div", "scorebox")
    assert time.perf_counter() - start < 5
