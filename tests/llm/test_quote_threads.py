"""Conversations rebuilt from made-up mail."""

from zilex.llm.quote_threads import build_conversations

MAIL = [
    ("m1", 1, "Shall we meet?\nTuesday suits me.", "x"),
    ("m2", 2, "> Shall we meet?\nYes.", "x"),
    ("m3", 3, ">> Shall we meet?\n> YES.\n\nGood, at ten.", "x"),
    ("m4", 4, "> > Shall we meet?\n> Tuesday  suits me.\nMe too.", "x"),
    ("m5", 5, "Something else", "x"),
    ("m6", 6, None, "x"),
    ("m7", 7, "> never written\nHello", "x"),
    ("m8", 1, "> Something else\nearlier than its quote", "x"),
    ("m9", 9, "> Something else\nother list", "y"),
]


def test_replies_and_conversations(spark):
    mail = spark.createDataFrame(MAIL, "message_id string, sent int, text string, list string")
    rows = build_conversations(mail, within=["list"]).collect()
    found = {r.message_id: (r.reply_to, r.conversation, r.depth, r.own_text) for r in rows}
    assert found == {
        "m1": (None, "m1", 0, "Shall we meet?\nTuesday suits me."),
        "m2": ("m1", "m1", 1, "Yes."),
        "m3": ("m2", "m1", 2, "Good, at ten."),
        "m4": ("m1", "m1", 1, "Me too."),
        "m5": (None, "m5", 0, "Something else"),
        "m6": (None, "m6", 0, ""),
        "m7": (None, "m7", 0, "Hello"),
        "m8": (None, "m8", 0, "earlier than its quote"),
        "m9": (None, "m9", 0, "other list"),
    }
    assert [r.message_id for r in rows if r.conversation == "m1"] == ["m1", "m2", "m3", "m4"]
    assert {r.message_id: r.reply_to for r in build_conversations(mail).collect()}["m9"] == "m5"
    assert build_conversations(mail.limit(0)).count() == 0


def test_a_long_chain_and_repeated_rows(spark):
    rows = [(f"{i:03}", i, (f"> line {i - 1}\n" if i else "") + f"line {i}", "x") for i in range(30)]
    chain = spark.createDataFrame(rows + rows[:3], "message_id string, sent int, text string, depth string")
    found = build_conversations(chain).collect()
    assert len(found) == 33 and all((r.conversation, r.depth) == ("000", r.sent) for r in found)
