import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from corvane.llm import jobs
from corvane.llm.html import extract_text
from corvane.llm.html.layout import render
from corvane.llm.html.tree import parse
from corvane.llm.tables import read_corpus_table
from tests.llm.corpora import table, add_conflicting_columns
from tests.support import assert_same_rows

# Synthetic HTML pages, many deliberately malformed, mapped to their expected rendered text.
EXPECTED_TEXT_BY_HTML = {
    "<h1>Title</h1><p>one\n  two<p>3<div>4</div>5": "Title\n\none two\n\n3\n\n4\n5",
    "a<b> b </b> <i>c</i>d<br>e<br><br>f</br>g": "a b cd\ne\n\nf\ng",
    "<p><b>bold<br><p>next</b> one": "bold\n\nnext one",
    "<b><p>in</b>side</p></span>out": "inside\n\nout",
    "<h1>a<h2>b</h3>c": "a\n\nb\n\nc",
    "1 < 2 &amp;&lt;p&gt; &#233;&copy &nope;": "1 < 2 &<p> é© &nope;",
    "<head><title>t</title><style>p{}</style><script>s='</p><p>x'</script><body>shown": "shown",
    "a<!-- <p>b --><!DOCTYPE x><?pi?><![CDATA[c]]>d<!-- open": "ad",
    '<a title="x>y" href=\'>\'>link</a><img alt="no"><a href="open': "link",
    "<p hidden>a<p STYLE='color:red; Display : none !important'>b<p>c": "c",
    "<div style=visibility:hidden>a <b style=visibility:visible>b</b></div>": "b",
    "<template><p>a</template><noscript><p>b</noscript><dialog>c</dialog><dialog open>d": "d",
    "<details>a<summary>b</summary></details><details open><summary>c</summary>d": "b\nc\nd",
    "<svg><title/><desc>a</desc><text>b</text></svg>": "b",
    "x<pre>\n a  b\n\n\tc</pre>y": "x\n\n a  b\n\n\tc\n\ny",
    "<blockquote>a<p>b</blockquote><dl><dt>c<dd>d<dt>e</dl>": "  a\n\n  b\n\nc\n  d\ne",
    "<ul><li>a<ol start=9><li>b<li hidden>x<li>c<br>d<li value=20>e</ol><li>f</ul>g": (
        "- a\n  9. b\n  10. c\n      d\n  20. e\n- f\n\ng"
    ),
    "<table><caption>Cap<tr><th>Name<th>N<tr><td>漢字語<td>1<tr hidden><td>x<tr><td><td>2</table>": (
        "Cap\nName   | N\n漢字語 | 1\n       | 2"
    ),
    "<table><td colspan=2>wide cell<td rowspan=2>r<td>s<tr><td>a<br>b<td>c<td>d": (
        "wide cell | r | s\na | c     |   | d\nb"
    ),
    "<table>stray<tr><td><table><td>a<td>b</table><td>c</table><td>d": "stray\na | b | c\n\nd",
    "<select><option>a<option>b</select>": "a\nb",
}

FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in "p li ol table tr td pre b br dd h1".split()
    ),
    *("<td colspan=3 rowspan=2>", "<tbody>", "<caption>", "<form>", " ", "\n", "word"),
]


def text_of(source):
    return render(parse(source)[1])


@pytest.mark.parametrize("source", EXPECTED_TEXT_BY_HTML)
def test_renders_expected_layout(source):
    assert text_of(source) == EXPECTED_TEXT_BY_HTML[source]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60))
def test_visible_words_are_not_dropped_or_duplicated(fragments):
    assert text_of("".join(fragments)).count("word") == fragments.count("word")


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w ",
        "<ul><li>w ",
        "<table><td>w ",
        "<td rowspan=99999 colspan=999>w <tr>",
        "<b>w </i>",
    ],
)
def test_large_nested_pages_preserve_text_with_bounded_output_size(unit):
    start_time = time.process_time()
    text = text_of("<table>" + unit * 5_000 + "<a " * 50_000)
    assert text.count("w") == 5_000 and len(text) < 5_000 * 500
    assert time.process_time() - start_time < 20


def test_job_preserves_all_visible_characters(spark, small_dir):
    pages_df = read_corpus_table(spark, small_dir, "pages")
    rows = jobs.page_texts(spark, small_dir).join(pages_df, "page_id").collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        visible_text = unescape(re.sub("<[^>]*>", "", row.html.partition("<body>")[2]))
        assert re.sub(r"[\s-]", "", row.text) == re.sub(r"[\s-]", "", visible_text)


def test_handles_edge_case_rows(spark):
    page = "<title> A &amp;\nB </title><p>x"
    rows = [(1, None), (2, ""), (3, page), (3, page), (None, "<p>y" * 20_000)]
    pages_df = add_conflicting_columns(
        table(spark, rows, "page_id long, html string"), "text", "title"
    )
    expected = [(1, None, None), (2, None, ""), *[(3, "A & B", "x")] * 2]
    result_df = extract_text(pages_df).select("page_id", "title", "text")
    assert_same_rows(result_df, [*expected, (None, None, "\n\n".join("y" * 20_000))])
    assert extract_text(pages_df.limit(0)).collect() == []
