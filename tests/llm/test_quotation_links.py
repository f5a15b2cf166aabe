from decanter.llm.quotation_links import conversations


def quote(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def found(spark, rows):
    messages = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "message_id long, text string, id string, hash string")
    return {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in conversations(messages).collect()}


def test_replies_are_linked_and_lose_their_quotes(spark):
    # Invented messages.
    first, second, third = "Shall we meet on Monday?", "Monday is fine.\nWhere?", "At the bridge."
    rows = [(1, first), (2, f"{second}\n{quote(first)}"), (3, f"{quote(second)}\n{quote(quote(first))}\n{third}"),
            (4, f">shall  we MEET\n> on monday?\n\nI can't."), (5, f"{quote('nobody wrote this')}\nHello"), (6, None), (7, ""),
            (8, f"{quote(third)}\nGood."), (9, quote(first)), (2, f"{second}\n{quote(first)}"), (None, "lost")]
    got = found(spark, rows)
    assert got == {
        1: (1, 0, None, first), 2: (1, 1, 1, second), 3: (1, 2, 2, third), 4: (1, 1, 1, "I can't."), 5: (5, 0, None, "Hello"),
        6: (6, 0, None, ""), 7: (7, 0, None, ""), 8: (1, 3, 3, "Good."), 9: (1, 1, 1, "")}


def test_other_quotes_link_where_the_longest_was_edited(spark):
    # Invented messages.
    rows = [(1, "Shall we meet?"), (2, "Monday is fine for all of us.\n\nWhere?\n> Shall we meet?"),
            (3, "> Monday is fine [...]\n>\n> Where?\n\nAt the bridge."), (4, "> Where exactly [...]\n>> Shall we meet?\nHere.")]
    assert {i: x[2] for i, x in found(spark, rows).items()} == {1: None, 2: 1, 3: 2, 4: 1}


def test_a_passage_in_many_messages_links_to_the_latest_before(spark):
    rows = [(i, "Thanks!" if i % 2 else "> Thanks!\nyes") for i in range(0, 20_000, 5)]
    got = found(spark, rows)
    assert got[0][:3] == (0, 0, None)
    assert all(got[i][2] == i - 5 for i in range(10, 20_000, 10))


def test_a_long_chain_of_replies(spark):
    rows = [(0, "note 0")] + [(i, f"note {i}\n> note {i - 1}") for i in range(1, 100)]
    assert found(spark, rows)[99] == (0, 99, 98, "note 99")
    assert found(spark, []) == {}
