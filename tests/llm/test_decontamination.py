"""Questions found word for word and with other numbers, names and units; clean texts left."""

from __future__ import annotations
import pyarrow as pa

from tessera.llm.decontamination import build_index, document_leaks, drop_leaks, find_items

# Questions and passages made up for the test.
ITEMS = {
    1: "Yesterday in the market Anna bought 12 apples and gave 5 apples to her brother Paul. How many apples does Anna have left after 5 days?",
    2: "A train travels at a steady speed of 60 km each hour. After how many hours has the train covered a distance of 240 km in total?",
    3: "too short", 4: None, 5: "",
}
FILLER = "Some other prose that says nothing about the matter, again and again with different words in it. "
TEXTS = {
    10: FILLER + ITEMS[1] + " " + FILLER,
    11: FILLER + ITEMS[1].replace("12", "31").replace("5", "8").replace("Anna", "Maria").replace("Paul", "Peter"),
    12: ITEMS[1].replace("gave 5", "gave 7"),  # two different values where the question has one
    13: ITEMS[2].upper(), 14: ITEMS[2].replace("60", "1,300.5").replace("km", "miles") + ITEMS[1],
    15: FILLER * 20, 16: "too short", 17: None, 18: "", 19: "A train travels at night. " + FILLER, 20: "5 " * 50_000,
}


def held(question, *texts):
    """Whether each text holds the question."""
    return [bool(f) for f in find_items(pa.array(texts), build_index([(1, question)]))]


def test_copies_with_words_put_in_or_left_out():
    q = ITEMS[2]
    texts = [q.replace("After how many hours", "After about how many hours"), q.replace("hour. After how", "hour. How"),
             q.replace("60", "twenty five").replace("how many hours", "how many full hours"), q.replace("many hours has", "many hours, as we like to know, has")]
    assert held(q, *[FILLER + t + " " + FILLER for t in texts]) == [True] * 4
    # Parts of a question that stand far apart are no copy.
    assert held(q, q[:60] + FILLER * 3 + q[60:]) == [False]


def test_numbers_in_words_are_numbers():
    q = "The farmer sold 25 boxes of pears in the morning and 25 boxes of plums before the shop was closed at night"
    assert held(q, q.replace("25 boxes of pears", "twenty-five boxes of pears")) == [True]


def test_different_numbers_may_become_equal():
    q = "In the kitchen there are 3 green apples and 5 yellow pears in a basket. How much fruit is in the basket now?"
    assert held(q, q.replace("3", "4").replace("5", "4"), q[:75] + " by 9 and 9 or 8") == [True, True]


def test_short_questions_and_those_full_of_numbers():
    for q in ["What is 12 + 7 * 3 - 4?", "Who wrote Hamlet?", "Name the largest planet.", "Sort 9, 4, 7, 1, 8, 3, 2, 6, 5, 10 and 12."]:
        assert held(q, FILLER + q + " " + FILLER, f"1) {q}", FILLER, "12 7 3 4 and 9, 4, 7, 1, 8, 3, 2, 6, 5, 10") == [True, True, False, False], q
