import re

from traitcast.llm.html_text import extract_text, learn_weights, main_text
from traitcast.llm.line_templates import drop_template_lines, recurring_lines
from traitcast.llm.quoted_replies import link_quotations


def test_recurring_templates_go_and_prose_stays(spark):
    # made-up boilerplate: a fixed line, one with a number and one with a name
    rows = [(k, f"Prose number {'abcdefghijklmnopqrst'[k]} stands alone here.\nAll rights reserved.\n"
                f"Printed on page {k} of this book.\nPlease write to our editor {'ABCDEFGHIJKLMNOPQRST'[k]}mith today.\nOk.", "x") for k in range(20)]
    rows += [(None, "All rights reserved.", "n"), (50, None, None), (51, "", "y"), (52, "All rights reserved.\nOne of a kind line.", "z"),
             (52, "All rights reserved.\nOne of a kind line.", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = drop_template_lines(docs)
    assert got.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in got.collect()]
    assert len(texts) == len(rows)
    for k in range(1, 20):
        assert (k, f"Prose number {'abcdefghijklmnopqrst'[k]} stands alone here.") in texts
    assert (50, None) in texts and (51, "") in texts and texts.count((52, "One of a kind line.")) == 2
    whole = "\n".join(t or "" for _, t in texts)
    assert whole.count("Printed on page") == whole.count("Please write to") == whole.count("All rights reserved.") == whole.count("Ok.") == 1
    assert drop_template_lines(docs.limit(0)).count() == 0


def test_templates_count_documents(spark):
    # made-up price list: one document, also as repeated rows, has a template twelve times; others share only its first words
    words = "ash bay elm fir fig oak yew box nut pea rye hop".split()
    prices = "\n".join(f"The price of fine {w} fell again today." for w in words)
    rows = [(0, prices)] * 12 + [(k + 1, f"The price of {w}a {w}b {w}c {w}d {w}e") for k, w in enumerate(words)]
    assert sorted(map(tuple, drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == sorted(rows)


def test_short_templates_with_numbers_go(spark):
    # made-up page furniture around sentences of their own, which share two of three words
    rows = [(k, f"Page {k + 1} of 300\nPosted on 2007-01-{k + 10}\n{k} comments\nThe old {'abcdefghijklmnopqrst'[k]}oat.\n{k}") for k in range(20)]
    got = {r.doc_id: r.text.split("\n") for r in drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[k] == rows[k][1].split("\n")[3:] for k in range(1, 20)) and got[0] == rows[0][1].split("\n")


def test_lines_are_not_broadcast(spark):
    lines = spark.createDataFrame([(1, f"Line {c} of many", []) for c in "abc"], "leaf long, line string, again array<int>")
    found = recurring_lines(lines, 2)
    assert found.count() == 0 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


PAGE = ("<html><head><title>T x</title><script>if (a<b) '</p>'</script></head><body><header>Site name</header><nav><a href=/>Home page</a></nav>"
        "<div class='cookie-notice'>We use cookies here</div><article><h1>Big&nbsp;title &amp; more</h1><p>First  words\nof<br>text <b>bold</b>.<p>Second one."
        "<div class=ad>Buy this now</div><p>Third &lt;one&gt;.</p><form>Your mail <input></form></article><section id=comments><p>I disagree with this"
        "</section><aside>Other news items</aside><footer>&copy; us</footer></body></html>")


def test_tokens_travel_without_their_line(spark):
    lines = spark.range(40).selectExpr("1L leaf", "concat('the same words stand in line ', id % 2) line", "id document", "cast(array() as array<int>) again")
    found = recurring_lines(lines, 20)
    assert sorted(r.line[-1] for r in found.collect()) == ["0", "1"]
    sent = re.findall(r"Generate posexplode.*?\), \[(.*?)\]", found._jdf.queryExecution().executedPlan().toString())
    assert sent and not any("line" in columns for columns in sent)


def test_article_text(spark):
    # made-up pages
    want = "Big title & more\nFirst words of text bold.\nSecond one.\nThird <one>."
    weights = learn_weights([PAGE] * 3)
    assert main_text(PAGE, weights) == want
    assert main_text(PAGE.replace("article>", "div>"), weights) == want
    rows = [(k, "u", PAGE) for k in range(4)] + [(9, None, None), (10, "u", ""), (11, "u", "<p"), (0, "u", PAGE)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text) for r in extract_text(pages).collect())
    assert got == [(0, want)] * 2 + [(1, want), (2, want), (3, want), (9, ""), (10, ""), (11, "")]
    assert extract_text(pages.limit(0)).count() == 0


def test_left_out_parts_neither_stay_for_their_size_nor_part_the_text():
    # made-up pages: a footer longer than the article, an advert behind the headline and one before the last line
    weights = learn_weights([PAGE] * 3)
    long = "many words of another kind " * 9
    assert main_text(f"<body><article><h1>Short</h1><p>Story.</article><footer>{long}</footer>", weights) == "Short\nStory."
    assert main_text(f"<body><article><p>Story.</article><div class=ad>{long}</div>", weights) == "Story."
    text = f"<h1>News</h1><div class='ad'><p>{long}<a href=x>Buy</a></p></div><p>The story.</p><div class='ad'><ul><li>{long}</ul></div><p>End.</p>"
    assert main_text(text, weights) == main_text(f"<article>{text}</article>", weights) == "News\nThe story.\nEnd."


def test_parts_around_the_article_stay():
    # made-up pages
    weights = learn_weights([PAGE] * 3)
    want = "Big title & more\nFirst words of text bold.\nSecond one.\nThird <one>."
    for tag in ("div class='content has-sidebar'", "div class=elementor-widget", "div class=widget", "div id=sidebar", "form"):
        around = PAGE.replace("<article>", f"<{tag}><article>").replace("</article>", f"</article></{tag.split()[0]}>")
        assert main_text(around, weights) == want, tag
    assert main_text(PAGE.replace("<h1>", "<div class='entry-header'><h1>").replace("</h1>", "</h1></div>"), weights) == want
    text = "Many words of the story stand in this long paragraph."
    assert main_text(f"<body><form><nav>Home</nav><div><p>{text}</p></div></form></body>", weights) == text
    comments = "<p>I disagree with all of this.</p>" * 30
    assert main_text(PAGE.replace("<p>I disagree with this", f"<article>{comments}</article>"), weights) == want


def test_quotes_link_replies(spark):
    # made-up messages
    rows = [(1, "Where is the  key?\nI need it."), (2, "> Where is the key?\n> I need it.\nUnder the mat."),
            (3, "On Monday, Ann wrote:\n> Under the mat.\n>> I need it.\nThanks!"), (4, "> i need it.\nMe too."), (5, "> Never said.\nHm."),
            (6, None), (7, ""), (8, "Thanks!"), (9, "> Thanks!\nWelcome."), (9, "> Thanks!\nWelcome."), (None, "x")]
    got = {r.message_id: tuple(r) for r in link_quotations(spark.createDataFrame([(*r, 0) for r in rows], "message_id long, text string, turn int")).collect()}
    assert got == {1: (1, 0, 1, None, "Where is the  key?\nI need it."), 2: (1, 1, 2, 1, "Under the mat."), 3: (1, 2, 3, 2, "Thanks!"),
                   4: (1, 1, 4, 1, "Me too."), 5: (5, 0, 5, None, "Hm."), 6: (6, 0, 6, None, ""), 7: (7, 0, 7, None, ""),
                   8: (8, 0, 8, None, "Thanks!"), 9: (8, 1, 9, 8, "Welcome.")}
    assert link_quotations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_same_words_in_several_conversations(spark):
    # made-up messages: every conversation has the same replies, told apart by its first message or by time alone
    rows = []
    for k in range(40):
        question = f"Where is key {k}?"
        rows += [(k, question), (100 + k, f"> {question}\nUnder the mat."), (200 + k, f">> {question}\n> Under the mat.\nThanks!"),
                 (300 + k, f">>> {question}\n>> Under the mat.\n> Thanks!\nWelcome."), (1000 + 2 * k, "Hello."), (1001 + 2 * k, "> Hello.\nHi.")]
    got = {r.message_id: (r.conversation_id, r.turn) for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {t * 100 + k: (k, t) for k in range(40) for t in range(4)} | {1000 + 2 * k + t: (1000 + 2 * k, t) for k in range(40) for t in range(2)}
