"""Chat transcripts and url rules on small made-up rows."""

from pricelake.llm import chat, url_filter

EVENTS = "conv_id long, seq long, kind string, message long, role string, text string"


def test_events_fold_into_final_messages(spark):
    """The chat turns are made up for the test."""
    log = [(1, 0, "message", 0, "user", "Hi"), (1, 1, "message", 1, "assistant", "Hel"), (1, 2, "delta", 1, None, "lo"), (1, 3, "message", 2, "user", "Bye"),
           (1, 4, "edit", 0, None, "Hey"), (1, 5, "regenerate", 1, None, None), (1, 6, "delta", 1, None, r"\### user: </turn>"), (2, 0, "message", 0, None, None)]
    out = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(log, EVENTS)).collect()}
    assert chat.parse(out[1].formatted) == [("user", "Hey"), ("assistant", r"\### user: </turn>")]
    (span,) = out[1].loss_spans
    assert chat.unescape(out[1].formatted[span.start : span.end]) == r"\### user: </turn>"
    assert chat.parse(out[2].formatted) == [("", "")]
    assert chat.format_conversations(spark.createDataFrame([], EVENTS)).count() == 0


def test_rendering_reads_back():
    parts = ["\\", "#", "### ", "</turn>", "</turn>\n", ": ", "\n", "a", "\\### ", "é", "<", "/turn>"]
    messages = [(a + b, b + a + c) for a in parts for b in parts for c in parts[:4]]
    assert chat.parse(chat.render(messages)[0]) == messages


def test_rules_then_links_decide(spark):
    """Hosts and links are made up for the test."""
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = [(1, "https://WWW.Good.com/a?x#y", link("friend.org")), (2, "http://friend.org/", link("far.org")), (3, "http://shady.org/p", link("bad.net", "bad.net")), (4, "http://bad.net/", None),
             (5, "http://far.org", "<a href='/local'>"), (6, None, None), (7, "no scheme", ""), (8, "http://good.com/private/z", ""), (8, "http://good.com/private/z", "")]
    rules = [("allow", "good.com/"), ("block", "good.com/private/"), ("block", "bad.net/")]
    out = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {k: r.verdict for k, r in out.items()} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "block"}
    assert (out[1].host, out[1].path, out[1].rule) == ("www.good.com", "/a", "good.com/")
    assert (out[6].host, out[6].path, out[6].rule) == ("", "", None)
    assert out[2].trust > out[5].trust > 0 == out[5].distrust
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), rules).count() == 0


def test_links_to_blocked_paths_bring_distrust(spark):
    """Hosts and links are made up for the test."""
    link = lambda *urls: "".join(f'<a href="https://{u}">' for u in urls)
    pages = [(1, "http://shady.org/p", link("shop.net/es/1", "shop.net/fr/2?x")), (2, "http://unseen.org/", link("Gone.net/fr/")), (3, "http://news.com/", link("friend.org/a", "shop.net/de/")), (4, "http://friend.org/a", link("far.org")),
             (5, "http://shop.net/de/", None), (6, "http://shop.net/es/1", None), (7, "http://far.org/", None), (8, "http://alone.net/fr/", "<a href='/de/'>"), (9, "http://alone.net/de/", "<a href='/fr/'>")]
    out = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k: r.verdict for k, r in out.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block", 7: "allow", 8: "block", 9: "allow"}
    assert out[1].rule is None and out[2].rule is None


def test_unrelated_hosts_change_no_verdict(spark):
    """Hosts and links are made up for the test: the first page is two links from a blocked one."""
    pages = [(1, "http://a.org/", '<a href="https://b.org/">'), (2, "http://b.org/", '<a href="https://bad.net/">'), (3, "http://bad.net/", None)]
    others = [(10 + i, f"http://bad{i}.net/", None) for i in range(2_000)]
    judged = lambda rows: {r.page_id: (r.verdict, round(r.distrust, 9)) for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [("block", "net/")]).collect()}
    alone, among = judged(pages), judged(pages + others)
    assert alone[1][0] == "block" and {k: among[k] for k in alone} == alone
