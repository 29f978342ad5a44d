"""Tests for news items and tickers. All feeds are synthetic; some are deliberately malformed."""

import pytest

from civicspark.operators import headlines
from tests import plain
from tests.helpers import assert_same_rows, make_df, values


def make_rss(*items, root="<rss>"):
    items_xml = "".join(f"<item>{item}</item>" for item in items)
    return f'<?xml version="1.0"?>\n{root}<channel><title>Feed</title>{items_xml}</channel></rss>\n'


def make_rss_from_titles(*titles):
    return make_rss(*[f"<title>{title}</title>" for title in titles])


def make_polls(*feed_pairs):
    columns = ("poll_id", "primary_xml", "secondary_xml")
    return [
        dict(zip(columns, (poll_id, *pair))) for poll_id, pair in enumerate(feed_pairs)
    ]


EDGE_CASE_ITEMS = (
    "",
    "loose text",
    "loose <title>beside text</title> and <enclosure url='u'/><more><title>x</title></more>",
    "<title/><link></link><pubDate></pubDate>",
    "<title> </title><link> a b </link><description>\n</description>",
    "<title><![CDATA[<b>A</b> &amp;]]> B&#160;&amp;nbsp;C</title><link><![CDATA[]]></link>",
    '<title lang="en">007</title><title>second</title><guid isPermaLink="false">1</guid>',
    '<m:title xmlns:m="urn:m">other</m:title><title>own<!-- aside --> title</title>',
    "<description>null</description><pubDate>4 Mar 2025 14:05:00 EDT</pubDate>",
)


def test_news_items_match_reference_xml_parser(spark):
    valid_xml = make_rss(*EDGE_CASE_ITEMS)
    documents = [
        valid_xml,
        make_rss(*EDGE_CASE_ITEMS, root='<rss xmlns="urn:feed">'),
        make_rss(),
        None,
        "",
        "no feed",
        valid_xml[: len(valid_xml) // 2],
        valid_xml.removesuffix("</rss>\n"),
        valid_xml.replace("</channel>", "</chanel>"),
        valid_xml + "trailing text",
        valid_xml + "</rss>",
        valid_xml + "<html>err</html>",
        valid_xml + "<br/>",
        valid_xml + "<rss></rss>",
        make_rss_from_titles("fine", "R & D"),
        make_rss_from_titles("fine", "&nbsp;"),
    ]
    polls = make_polls(*zip(documents, documents))
    feeds = ("primary", "secondary")
    expected = [
        item
        for poll in polls
        for feed in feeds
        for item in plain.parse_feed_items(poll, feed)
    ]
    assert len(expected) == 4 * len(EDGE_CASE_ITEMS)
    assert_same_rows(
        headlines.news_items(make_df(spark, "news_feeds", polls)), expected
    )


def test_parses_nested_items_and_ignores_items_in_comments_or_cdata(spark):
    ignored_item = "<item><title>hidden</title></item>"
    document = (
        '<?xml version="1.0"?><feed><item a="/>"><title>top</title></item><item/>'
        f"<!-- {ignored_item} --><note><![CDATA[{ignored_item}]]></note><items><group><item\n>"
        "<item><title>inner</title></item><title><![CDATA[deep</item>]]></title></item >"
        "</group></items></feed>\n<!-- </feed> -->"
    )
    (poll,) = make_polls((None, document))
    items_df = headlines.news_items(make_df(spark, "news_feeds", [poll]))
    titles = ["top", "", "deep</item>", "inner"]
    assert values(items_df, "item_no", "title") == list(enumerate(titles, start=1))
    assert_same_rows(items_df, plain.parse_feed_items(poll, "secondary"))


def test_relevant_headlines_require_location_and_safety_term(spark):
    feed = make_rss(
        "<title>Arrest in Queens and Brooklyn</title>",
        "<title>NYC subway</title>",
        "<title>Police in New</title><description>York</description>",
        "<title>Weather in Queens</title>",
        "<title>Theft</title>",
        "<description>Theft in the Bronx</description>",
    )
    items_df = headlines.secondary_items(
        make_df(spark, "news_feeds", make_polls((None, feed)))
    )
    assert values(headlines.relevant_headlines(items_df), "item_no", "borough") == [
        (1, "Brooklyn"),
        (2, "Manhattan"),
        (3, "NYC"),
    ]


@pytest.mark.parametrize(("asked", "applied"), [(12, 12), (0, 3), (99, 25)])
def test_digest_falls_back_through_feeds_in_order(spark, asked, applied):
    stories = [f"Bronx police story {number}" for number in range(120)]
    polls = make_polls(
        (make_rss_from_titles(*stories), make_rss_from_titles(*stories)),
        (
            make_rss_from_titles(*stories[:2]),
            make_rss_from_titles(*[story.upper() for story in stories]),
        ),
        (make_rss_from_titles(*[stories[0]] * 3), make_rss_from_titles(*stories)),
        (make_rss_from_titles(*["too short"] * (4 * applied - 1), *stories), None),
        (make_rss_from_titles(*[stories[0]] * (2 * applied - 1), *stories[1:]), None),
        (None, make_rss_from_titles(*["Weather"] * (2 * applied - 1), *stories)),
        (
            make_rss_from_titles("\N{GRINNING FACE}" * 11),
            make_rss_from_titles("Weather"),
        ),
    )
    digest = headlines.headline_digest(
        make_df(spark, "news_feeds", polls), asked
    ).toArrow()
    assert_same_rows(
        digest, [slot for poll in polls for slot in plain.digest(poll, applied)]
    )
    assert max(values(digest, "slot")) == applied
    sources = {"primary", "secondary", "primary+secondary", "static-fallback"}
    assert set(values(digest, "digest_source")) == sources
