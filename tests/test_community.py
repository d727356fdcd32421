"""Community analytics on small made-up posts, odd values included."""

from datetime import datetime

from tejado.operators import community, trends

DDL = ("id bigint, content_id string, source_name string, title string, content string, municipality string, "
       "state string, sentiment string, published_at timestamp_ntz, source_url string, comment_id string, "
       "discussion_id string, transaction_context string, extracted_keywords array<string>")


def posts(spark, rows):
    return spark.createDataFrame(rows, DDL)


def row(i, **kw):
    base = dict(id=i, content_id=f"c{i}", source_name="S", title="T", content="body", municipality="M", state="E",
                sentiment="positive", published_at=datetime(2026, 12, 30, 10, 0, 0), source_url="u", comment_id="",
                discussion_id=f"t{i}", transaction_context="", extracted_keywords=["agua"])
    base.update(kw)
    return tuple(base[k.split()[0]] for k in DDL.split(", "))


def test_empty_input_gives_zeros(spark):
    empty = posts(spark, [])
    r = community.community_quick_stats(empty).collect()[0]
    assert (r.questions, r.sources, r.topics, r.net_sentiment, r.sentiment_label) == (0, 0, 0, 0.0, "neutral")
    assert community.sentiment_mix(empty, datetime(2026, 12, 31).date()).count() == 0
    assert community.trending_questions(empty).count() == 0


def test_sentiment_classes_and_negative_net(spark):
    rows = [row(1, sentiment="Positive"), row(2, sentiment="NEGATIVE"), row(3, sentiment="negative"),
            row(4, sentiment="Neutral-Negative"), row(5, sentiment=None), row(6, sentiment=""),
            row(7, sentiment="None", municipality=""), row(8, sentiment=" positive", municipality=None)]
    r = community.community_quick_stats(posts(spark, rows)).collect()[0]
    # (1 - 2) / 8 * 100 = -12.5 rounds half to even to -12.5; a negative net is labelled neutral.
    assert (r.questions, r.topics, r.net_sentiment, r.sentiment_label) == (8, 1, -12.5, "neutral")
    mix = community.sentiment_mix(posts(spark, rows), datetime(2026, 12, 31).date()).collect()[0]
    assert (mix.positive, mix.negative, mix.neutral) == (12.5, 25.0, 62.5)


def test_discussion_view_fallbacks(spark):
    rows = [row(1, title="", content="", source_name="", municipality="", state="", sentiment=None,
                published_at=None, source_url=None),
            row(2, published_at=datetime(2026, 1, 2, 3, 4, 5, 120000))]
    got = {r.id: r for r in community.discussion_view(posts(spark, rows)).collect()}
    a = got["c1"]
    assert (a.source, a.location, a.published_at, a.question, a.summary, a.sentiment, a.url) == (
        "Unknown", "Mexico", "Unknown", "Untitled discussion", "No summary available.", "Neutral", "")
    assert got["c2"].published_at == "2026-01-02 03:04:05.120000"


def test_discussion_page_filters_and_search(spark):
    rows = [row(i, title=f"Agua en zona {i}", municipality="A" if i % 2 else "B",
                published_at=datetime(2026, 12, i % 28 + 1)) for i in range(1, 13)]
    df = posts(spark, rows)
    page = community.discussion_page(df, location="A", search="  AGUA ", page=1).collect()
    assert [r.position for r in page] == [1, 2, 3, 4, 5]
    assert all(r.location == "A" for r in page)
    second = community.discussion_page(df, location="A", page=2).collect()
    assert [r.position for r in second] == [6]
    by_location = community.discussion_page(df, sort="location").collect()
    assert [r.location for r in by_location] == ["A"] * 5
    assert community.discussion_page(df, intent="Discusión").count() == 5


def test_topic_trends_new_and_growth(spark):
    rows = [row(1, extracted_keywords=["agua", "agua", "", None, "Renta"], published_at=datetime(2026, 12, 30)),
            row(2, extracted_keywords=["renta"], published_at=datetime(2026, 12, 20)),
            row(3, extracted_keywords=["renta"], published_at=datetime(2026, 12, 29))]
    got = {r.topic: r for r in trends.topic_trends(posts(spark, rows), datetime(2026, 12, 31).date(), 7).collect()}
    assert (got["agua"].mentions, got["agua"].previous_mentions, got["agua"].growth_percent,
            got["agua"].trend_direction) == (1, 0, None, "new")
    assert (got["renta"].mentions, got["renta"].previous_mentions, got["renta"].growth_percent,
            got["renta"].trend_direction) == (1, 1, 0.0, "stable")
    assert got["Renta"].mentions == 1


def test_executive_summary_text(spark):
    rows = [row(1), row(2, sentiment="negative"), row(3)]
    got = dict(map(tuple, community.executive_summary(posts(spark, rows), datetime(2026, 12, 31, 8, 30),
                                                      {"date_range": "30d", "location": "Río"}).collect()))
    assert got["Export date"] == "2026-12-31T08:30:00" and got["Date range"] == "30d"
    assert got["Applied filters"] == '{"date_range": "30d", "location": "Río"}'
    assert got["Sentiment"] == "+33.3% positive" and got["Questions"] == "3"
