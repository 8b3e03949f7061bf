import random

import numpy as np

from tidewater.llm.language import best_path, document_languages, identify, learn

# Made-up languages: each has syllables of its own.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tur"], "bb": ["sche", "ung", "wa", "pf"], "cc": ["жа", "ло", "ви"]}


def sentence(language, words):
    return " ".join("".join(random.choices(SYLLABLES[language], k=random.randint(1, 4))) for _ in range(words))


def test_languages_and_spans(spark):
    random.seed(1)
    train = spark.createDataFrame([(sentence(x, 40), x) for x in SYLLABLES for _ in range(30)] + [(None, "aa"), ("x", None), ("", "bb")], "text string, lang string")
    texts = [(1, sentence("aa", 20)), (2, sentence("bb", 30) + "\n" + sentence("aa", 12)), (3, sentence("cc", 5)), (4, None), (5, ""), (6, "123 !?\n"), (7, "日本語"), (8, sentence("bb", 60_000))]
    rows = spark.createDataFrame([(i, t, "aa", 1.0) for i, t in texts], "doc_id long, text string, lang string, score double")
    got = {r.id: r for r in identify(rows, learn(train)).collect()}
    assert {i: r.lang_pred for i, r in got.items() if i != 7} == {1: "aa", 2: "bb", 3: "cc", 4: "und", 5: "und", 6: "und", 8: "bb"}
    assert [tuple(s) for s in got[2].spans] == [(0, 30, "bb"), (30, 12, "aa")]
    assert got[1].score > 0.999 and 0.5 < got[2].score < 0.95 and got[4].score == 0 and got[4].spans == []
    assert got[7].lang_pred in SYLLABLES and all(0 <= r.score <= 1 for r in got.values())
    untaught = identify(rows, learn(train.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)}
    assert identify(rows.limit(0), learn(train)).collect() == []


def test_scripts_that_are_not_told_apart(spark):
    # Made-up words in Latin, Bengali, Tamil, Georgian and Adlam letters.
    syllables = {"aa": ["ka", "lo"], "bn": ["বাং", "লা", "কি"], "ta": ["தமி", "ழ்", "கா"], "ka": ["ქარ", "თუ", "ლი"], "ff": ["𞤆𞤵", "𞤤𞤢", "𞤪"]}
    random.seed(2)
    made = lambda x: " ".join("".join(random.choices(syllables[x], k=3)) for _ in range(20))
    model = learn(spark.createDataFrame([(made(x), x) for x in syllables for _ in range(20)], "text string, lang string"))
    got = identify(spark.createDataFrame([(x, made(x)) for x in syllables], "doc_id string, text string"), model).collect()
    assert {r.id: r.lang_pred for r in got} == {x: x for x in syllables} and all(r.score > 0.99 for r in got)


def test_many_languages(spark):
    # Made-up languages, each with letters of its own in one script.
    languages = [f"x{i:03}" for i in range(160)]
    word = lambda i: "".join(chr(0x4E00 + 3 * i + k % 3) for k in range(5))
    model = learn(spark.createDataFrame([(" ".join([word(i)] * 5), x) for i, x in enumerate(languages)], "text string, lang string"))
    got = identify(spark.createDataFrame([(x, word(i)) for i, x in enumerate(languages)], "doc_id string, text string"), model).collect()
    assert all(r.lang_pred == r.id for r in got)


def test_best_path_equals_brute_force():
    random = np.random.default_rng(3)
    lengths = [0, 1, 5, 7, 0, 3]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    scores = random.normal(size=(bounds[-1], 3)).astype(np.float32)
    found = best_path(scores, bounds, 0.7)

    def worth(path, own):
        return sum(own[i, x] for i, x in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))

    for a, b in zip(bounds[:-1], bounds[1:]):
        if a == b:
            continue
        every = np.indices((3,) * (b - a)).reshape(b - a, -1).T
        assert worth(found[a:b], scores[a:b]) >= max(worth(p, scores[a:b]) for p in every) - 1e-5


def test_held_out_accuracy(spark, small_folder):
    got = document_languages(spark, small_folder).where("held_out")
    truth = spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "lang")
    rows = got.join(truth, "doc_id").where("lang_pred <> 'und'").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
