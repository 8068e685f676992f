"""Page text, URL verdicts and chat parsing on small invented pages and transcripts."""

from __future__ import annotations

import re

from adlift.llm import chat_format, html_text, url_filter

PAGE = (
    "<html><head><title>T</title></head><body><div>Every page says this</div><header>Site</header>"
    "<div class='cookie-notice'>We use cookies</div><div><h1>Story {n}</h1><p>First &amp; <b>bo</b>ld {n}<br>line"
    "<p>Second {n}</div><div id=comments><p>Nice</p></div><form>Mail</form><footer>End</footer>"
)


def test_page_text_leaves_templates_out(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(n=i)) for i in range(5)]
    rows += [(5, None, None), (6, "x", ""), (7, "http://b.example/", "<article><p>Alone<ul><li>one<li>two</article>after")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert {i: got[i] for i in range(5)} == {i: f"Story {i} First & bold {i} line Second {i}" for i in range(5)}
    assert (got[5], got[6], got[7]) == ("", "", "Alone one two")
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_each_template_of_a_host_is_found(spark):
    # Four templates of equal size, so no text is on most pages of the host.
    names = ("story", "offer", "thread", "profile")
    page = "<body><div class={name}><div><p>About every {name}</p></div><h1>{word}</h1>{more}<p>Long own text of {word}</p></div>"
    rows = [
        (k * 10 + i, f"http://a.example/{k}/{i}", page.format(name=name, word=f"{name} {'abcdef'[i]}", more=f"<ul><li>{i}</ul>" * (i % 2)))
        for k, name in enumerate(names) for i in range(6)
    ]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 24 and not any("About" in r.text for r in got)
    assert all("Long own text of" in r.text for r in got)


def test_long_notices_go_and_copies_stay(spark):
    notice = "This site shows the same long notice beside every article, however short it is. " * 3
    words = ("red", "green", "blue", "white")
    pages = [("a", f"<article><p>{notice}</p><p>All {w}</p></article>") for w in words]
    pages += [("b", f"<article><p>{notice}</p></article><p>{w}</p>") for w in words]
    pages += [("c", f"<article><p>{notice}</p><p>Read {i} times</p></article>") for i in range(4)]
    rows = [(i, f"http://{host}.example/{i}", html) for i, (host, html) in enumerate(pages)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    got = [r.text for r in sorted(found, key=lambda r: r.page_id)]
    copied = notice.strip()
    assert got == [f"All {w}" for w in words] + [copied] * 4 + [f"{copied} Read {i} times" for i in range(4)]


def test_marks_never_drop_the_page_itself():
    cases = {
        "<body class='has-sidebar'><p>Text</p><div class=sidebar>Menu</div>": "Text",
        "<html class=menu><body><main class=widget><article class='share'>Text</article></main>": "Text",
        "<body><form id=f><div><p>A long story in a form</p><select><option>x</select></div></form>": "A long story in a form",
        "<body><div class='with-sidebar'><main>Text</main></div><p>Other words beside it": "Text",
        "<body><p>A story</p><form>Your mail</form>": "A story",
        "<article>Text<article class=comment>Nice</article></article><form>A long text about mails</form>": "Text",
        "<article><p class=ad>Buy<p>One<p>Two</article>": "One Two",
        "<article><ul><li class=ad><p>Buy<li>One</ul>": "One",
        "<article><table><tr class=ad><td><p>Buy<tr><td>One<td class=ad>Buy<td>Two</table></article>": "One Two",
        "<head><title>T</title><body><p>Text": "Text",
        "<main><p>A long introduction to the topic of the page</p><article>More</article></main>": "A long introduction to the topic of the page More",
        "<main><article>A story of its own</article><p>See also</p></main>": "A story of its own",
        "<article><p>One<p class=share-price>Two<div class='related work'>Three</div><div class=related-posts>Four</div></article>": "One Two Three",
        "<article><p>One<ul class='share-buttons x1'><li>Mail</ul><div class='site-footer Ab_c'>End</div></article>": "One",
    }
    assert {html: html_text.main_text(html, set()) for html in cases} == cases


def test_trees_align_in_order():
    wrapper = [(-1, "body"), (0, "nav"), (0, "div"), (2, "p")]
    page = [(-1, "body"), (0, "div"), (1, "h1"), (1, "p"), (0, "nav")]
    assert html_text.align(page, wrapper) == [0, 2, -1, 3, -1]


def test_url_verdicts(spark):
    rules = [url_filter.site_rule(*r) for r in (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"))]
    rules.append(url_filter.word_rule("block", "casino"))
    cases = [
        ("http://Example.ORG/es/x?q=/", "example.org", "/es/x", "example.org/es/", "block"),
        ("http://www.example.org/en/12", "www.example.org", "/en/12", "example.org/en/1", "block"),
        ("http://casino.example.org/EN/1", "casino.example.org", "/EN/1", "org/", "allow"),
        ("http://my-casino.com", "my-casino.com", "", None, "block"),
        ("http://casinos.com/", "casinos.com", "/", None, "allow"),
        ("http://a.org#b://c/", "a.org", "", None, "allow"),
        ("notexample.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls = spark.createDataFrame([(i, case[0]) for i, case in enumerate(cases)], "page_id long, url string")
    got = url_filter.judge_urls(urls, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [case[1:] for case in cases]


def test_url_rules_found_by_token_decide_like_all_rules(spark):
    rules = [url_filter.site_rule("allow", "org/"), url_filter.site_rule("block", "b.org/x/"), url_filter.word_rule("block", "Foo-Bar"), *url_filter.general_rules()]
    hosts = ("a.com", "b.org", "my-casino.net", "10.0.0.1", "10.0.0.1:80", "sex.example", "foo-bar.com", "foo.bar.com", "casino\u212a.com", "")
    paths = ("", "/", "/login", "/LOGIN.php", "/x/login", "/login/help", "/signin", "/adult-education/1", "/adult-education/porn", "/sex", "/sussex",
             "/tag/a/page/2", "/tag/a/b/page/2", "/calendar/2024/05", "/wp-login.php", "/feed.xml", "/FOO-BAR", "/x/y", "/cgi-bin/a", "/Casino-Royale")
    places = [(host, path) for host in hosts for path in paths]

    def verdict(place):
        fitting = [r for r in rules if re.search(r.pattern, place, re.ASCII)]
        best = max(fitting, key=lambda r: (r.rank, r.name), default=None)
        return (best.name if best and best.listed else None, best.verdict if best else "allow")

    urls = spark.createDataFrame([(i, f"http://{host}{path}?q=casino") for i, (host, path) in enumerate(places)], "page_id long, url string")
    got = url_filter.judge_urls(urls, rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [verdict(host + path) for host, path in places]
    assert {r.verdict for r in got if r.path == "/adult-education/1" and r.host == "a.com"} == {"allow"}
    assert url_filter.judge_urls(urls.where("page_id < 0"), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(urls, []).collect()} == {"allow"}


def test_roles_are_recovered_without_some_markers(spark):
    # Invented turns: questions by the user, statements by the assistant.
    def lines(conv_id, bare):
        for turn in range(6):
            role = ("user", "assistant")[turn % 2]
            text = f"Is {turn} even?" if role == "user" else f"Note: it is {turn}."
            marker = "" if turn in bare else f"{role.title()}: "
            yield conv_id, turn * 2, role, True, marker + text
            yield conv_id, turn * 2 + 1, role, False, ""

    known = [x for c in range(40) for x in lines(c, {c % 6})]
    model = chat_format.learn_role_model(
        spark.createDataFrame(known, "conv_id long, line_no int, role string, starts_turn boolean, line string")
    )
    text = "\n".join(x[4] for x in lines(99, {2, 3}))
    rows = spark.createDataFrame([(99, text), (1, None), (2, " \n")], "conv_id long, text string")
    got = chat_format.parse_transcripts(rows, model).orderBy("turn").collect()
    assert [(r.conv_id, r.role) for r in got] == [(99, ("user", "assistant")[i % 2]) for i in range(6)]
    assert got[2].text == "Is 2 even?"


def test_text_without_a_speaker_marker_stays_whole(spark):
    # Invented turns that start like a marker but are text.
    starts = ("Note: it is 3.", "http://x.example is a page", "a) first option", "A note (b) on it", "Re: mail", "[x] done", "Time 10:30 is fine", "Answer: no")
    turns = [(role, f"{starts[(3 * i + k) % len(starts)]} {i}") for i in range(12) for k, role in enumerate(("user", "assistant"))]
    lines = [(c, 3 * i + at, role, at == 0, line) for c in range(30) for i, (role, text) in enumerate(turns)
             for at, line in enumerate((f"{role.title()}: {text}", ""))]
    model = chat_format.learn_role_model(
        spark.createDataFrame(lines, "conv_id long, line_no int, role string, starts_turn boolean, line string")
    )
    marked = "\n\n".join(f"{role.title()}: {text}" for role, text in turns)
    assert chat_format.split_turns(marked, model) == turns
    # Without any marker the roles are guesses, but no text is lost.
    for text in ("\n\n".join(text for _, text in turns if not text.startswith("Answer")), *starts[:-1]):
        found = chat_format.split_turns(text, model)
        assert "".join("".join(t for _, t in found).split()) == "".join(text.split())


def test_odd_transcripts(spark):
    empty = spark.createDataFrame([], "conv_id long, line_no int, role string, starts_turn boolean, line string")
    model = chat_format.learn_role_model(empty)
    rows = spark.createDataFrame([(None, "User: a"), (None, "User: b"), (1, "x" * 100_000), (1, None)], "conv_id long, text string")
    got = chat_format.parse_transcripts(rows, model).collect()
    # A model that has seen nothing takes any role, so it cuts no marker.
    assert sorted((r.conv_id or 0, r.turn, len(r.text)) for r in got) == [(0, 0, 7), (0, 0, 7), (1, 0, 100_000)]
    assert chat_format.parse_transcripts(rows.limit(0), model).count() == 0
