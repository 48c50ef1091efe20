"""Reply links from quotations.  All messages here are made up for the test."""

from tillflow.llm.quotes import link_conversations

MESSAGES = [
    (1, "a", 1, "Shall we meet?\nAt noon."),
    (2, "a", 2, "> shall  we meet?\n> At noon.\nYes, at noon then."),
    (3, "a", 3, "> > Shall we meet?\n> Yes, at noon then.\nGood."),
    (4, "a", 4, ">Good.\nSee you."),
    (5, "a", 5, "> Shall we meet?\nNo."),
    (6, "a", 6, "> Nobody wrote this\nAnother matter."),
    (7, "b", 7, "> Shall we meet?\nOther mailbox."),
    (8, None, 8, None), (9, "a", None, ""), (None, "a", 1, "lost"), (2, "a", 2, "> x\nrepeated key"),
    (10, "a", 0, "> Good.\nSent before what it quotes."),
]


def test_links(spark):
    messages = spark.createDataFrame([(*m, 0) for m in MESSAGES],
                                     "message_id long, mailbox string, sent int, text string, depth int")
    rows = {r.message_id: r for r in link_conversations(messages).collect()}
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in rows.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 3, 3), 5: (1, 1, 1), 6: (6, 0, None), 7: (7, 0, None),
        8: (8, 0, None), 9: (9, 0, None), 10: (10, 0, None)}
    assert rows[3].text == "Good." and rows[8].text == "" and rows[1].text == "Shall we meet?\nAt noon."
    assert link_conversations(messages.limit(0)).count() == 0


def test_repeated_and_empty_messages(spark):
    messages = [
        (1, "a", 1, "continue"), (2, "a", 2, "> continue\nFirst part"),
        (3, "a", 3, "> > continue\n> First part\ncontinue"), (4, "a", 4, "> > First part\n> continue\nSecond part"),
        (11, "b", 1, "A question"), (12, "b", 2, "> A question\n"), (13, "b", 3, "> > A question\n> \nAnyone?"),
        (21, "c", 1, "The beginning"), (22, "c", 3, "> > The beginning\n> This message is lost\nAn answer"),
    ]
    rows = link_conversations(spark.createDataFrame(messages, "message_id long, mailbox string, sent int, text string"))
    assert {r.message_id: (r.parent_id, r.depth) for r in rows.collect()} == {
        1: (None, 0), 2: (1, 1), 3: (2, 2), 4: (3, 3), 11: (None, 0), 12: (11, 1), 13: (12, 2),
        21: (None, 0), 22: (21, 1)}


def test_long_chains_and_common_lines(spark):
    chain = [(i, "m", i, f"> line {i - 1} of the chain\nline {i} of the chain\nThanks") for i in range(40)]
    chain += [(100 + i, "m", 100 + i, "> Thanks\nThanks") for i in range(200)]
    rows = {r.message_id: r for r in link_conversations(
        spark.createDataFrame(chain, "message_id long, mailbox string, sent int, text string")).collect()}
    assert all(rows[i].depth == i and rows[i].conversation_id == 0 for i in range(40))
    assert all(rows[100 + i].parent_id == 0 for i in range(200))
