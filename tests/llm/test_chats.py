from tidewatch.llm import chats


def test_only_the_fullest_log_of_a_chat_stays(spark):
    # Made-up chat turns.
    a, b, c = (0, "user", "hi"), (1, "assistant", "hello"), (2, "user", None)
    rows = [(1, *a), (2, *a), (2, *b), (3, *a), (3, *b), (3, *c), (3, *c), (4, *a), (4, *b), (4, *c), (5, *b), (6, None, None, None)]
    turns = spark.createDataFrame([(*row, 9) for row in rows], "conv_id long, turn long, role string, text string, place int")
    got = {row.conv_id: (row.n_turns, row.n_logged, row.text) for row in chats.chat_texts(turns).collect()}
    assert got == {
        3: (3, 2, "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n"),
        5: (1, 1, "<|assistant|>\nhello\n"),
        6: (1, 1, "<||>\n\n"),
    }
    assert chats.chat_texts(turns.where("false")).count() == 0
