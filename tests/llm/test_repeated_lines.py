import numpy as np

from tidewater.llm.repeated_lines import common_lines, run_hashes, without_repeated_lines

# A made-up passage of four lines, 28 words, with a blank line inside.
PASSAGE = [f"line {n} of a passage that recurs" for n in range(2)] + [""] + [f"more of it in line number {n}" for n in range(2)]


def text(*lines):
    return "\n".join(lines)


def shared(earlier, later):
    return common_lines(earlier, earlier, later, later)


def test_alignment():
    assert shared([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [1, 2, 4]
    assert shared([5, 1, 5, 2], [5, 1, 5, 2, 5]) == [0, 1, 2, 3, 4]
    assert shared([], [1]) == [] == shared([1], [2])


def test_moved_and_recurring_passages_are_aligned():
    assert shared([1, 2, 3, 7, 8], [7, 8, 1, 2, 3]) == [0, 1, 2, 3, 4]
    assert shared([6, 1, 2], [1, 2, 9, 1, 2, 1]) == [0, 1, 3, 4, 5]
    assert shared([5], [5] * 50_000) == list(range(50_000))


def test_runs_have_enough_words_and_end_with_their_text():
    hashes, words = np.array([11, 0, 12, 13, 11, 0, 12, 13]), np.array([3, 0, 2, 4, 3, 0, 2, 4])
    runs = run_hashes(hashes, words, np.array([0, 4, 8]), 5).tolist()
    assert runs[:4] == runs[4:] and runs[1] == 0 == runs[3] and 0 != runs[0] != runs[2] != 0
    assert run_hashes(hashes, words, np.array([0, 4, 8]), 10).tolist() == [0] * 8
    assert run_hashes(hashes[:0], words[:0], np.array([0]), 5).tolist() == []


def test_passage_of_lines_that_each_occur_elsewhere_first(spark):
    lines = [f"{word} is the first of ten or more words in this line" for word in ("one", "two", "three")]
    rows = list(enumerate(lines)) + [(7, text(*lines, "seven")), (8, text("eight", *lines))]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows) | {8: "eight"}


def test_passages_stay_in_the_first_document_only(spark):
    rows = [
        (5, text("own words", *PASSAGE, "an end of its own")),
        (9, text(*PASSAGE)),
        (2, text("first to have it", *PASSAGE, "", "and more")),
        (3, text("line 0 of a passage that recurs", "but only one line of it")),
        (4, None),
        (6, ""),
        (7, text("x " * 30, "x " * 30)),
        (None, text(*PASSAGE)),
        (8, text(*["", "filler"] * 3000, *PASSAGE, "tail")),
    ]
    got = {r.doc_id: r for r in without_repeated_lines(spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, removed_lines int, id int")).collect()}
    assert len(got) == len(rows)
    assert got[5].text == "own words\nan end of its own" and got[5].removed_lines == [1, 2, 3, 4, 5]
    assert got[9].text == "" and got[8].text == text(*["", "filler"] * 3000, "tail")
    for i, own in rows:
        if i not in (5, 8, 9):
            assert got[i].text == own and got[i].removed_lines is None


def test_texts_that_share_an_id_lose_their_own_repeats_only(spark):
    own = text(*(f"line {n} of a text that nothing else has" for n in range(6)))
    rows = [(1, text(*PASSAGE)), (2, text(*PASSAGE, "tail")), (2, own), (2, own)]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in got) == [(1, text(*PASSAGE), None), (2, own, None), (2, own, None), (2, "tail", [0, 1, 2, 3, 4])]


def test_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
