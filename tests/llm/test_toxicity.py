import random

from tidewater.llm.toxicity import CLASSES, NEGATION, THREAT, Grammar, choose_stems, compose, document_toxicity, learn_insults, score_toxicity

# Made-up words stand for insults throughout.
INSULTS = ["blorfen", "snivvy", "grotzka"]


def made_up_texts(toxic, clean):
    random.seed(8)
    word = lambda: "".join(random.choices("aeioubdklmnrst", k=random.randint(2, 6)))
    text = lambda extra: " ".join(random.sample([word() for _ in range(40)] + extra, 40 + len(extra))) + "."
    return [(text([random.choice(INSULTS) + random.choice(["", "s", "est"]) for _ in range(2)]), 1) for _ in range(toxic)] + [(text([]), 0) for _ in range(clean)]


def test_learned_insults_mark_new_texts(spark):
    insults = learn_insults(spark.createDataFrame(made_up_texts(60, 300) + [(None, 1), ("x", None)], "text string, toxic int"))
    assert insults and all(any(i.startswith(s.rstrip("$")) for i in INSULTS) for s in insults)
    rows = [(1, "Such a BLORFEN, really."), (2, "A calm day."), (3, None), (4, ""), (5, "calm " * 50_000 + "snivvyish")]
    got = {r.id: r for r in score_toxicity(spark.createDataFrame([(*r, 0.1) for r in rows], "doc_id long, text string, score double"), insults).collect()}
    assert [i for i, r in got.items() if r.score >= 0.5] == [1, 5]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == got[4].score == got[2].score
    assert learn_insults(spark.createDataFrame([], "text string, toxic int")) == {}


def test_grammar_weighs_clauses():
    rules = Grammar((("blorfen$", 4.0), ("sniv", 4.0), (">zonk", 5.0)))
    weight = lambda text: sum(w for _, _, w in rules.matches(text))
    assert weight("a blorfen here") == 4.0 and weight("snivvy") == 4.0
    assert weight("you blorfen") > weight("a blorfen") > weight("not a blorfen") > weight("she never said blorfen") / 1.5
    assert weight("not this. a blorfen") == 4.0 == weight("this is not nice but a blorfen")
    assert weight("blorfenish unsnivvy") == 0
    assert weight("a blorfen that is not") < weight("a blorfen") == weight("a blorfen do not come here again")
    assert weight("a blorfen, said the man") < weight("a blorfen")
    assert weight("x " * 3000 + "you" + " x" * 3000 + " blorfen") == 6.0


def test_threats_need_a_writer_and_a_target():
    rules = Grammar(((">zonk", 5.0),))
    weight = lambda text: sum(w for _, _, w in rules.matches(text))
    assert all(weight(t) > 0 for t in ["i will kill you", "we kill all of them", "je vais te tuer", "now i zonk you"])
    clean = ["we kill time", "bleach will kill germs", "you know that bleach will kill germs", "the late frost may kill them all",
             "i will not kill you", "he said i will kill you", "i kill germs for you"]
    assert [t for t in clean if weight(t)] == []


def test_composed_transducers_read_like_one_after_the_other():
    random.seed(4)
    for _ in range(200):
        kinds = random.choices(CLASSES, k=8)
        both, a, b = compose(NEGATION, THREAT), NEGATION.start, THREAT.start
        state = both.start
        for kind in kinds:
            state, out, factor = both.read(state, kind)
            a, between, one = NEGATION.read(a, kind)
            b, want, two = THREAT.read(b, between)
            assert (out, factor) == (want, one * two)


def test_threat_words_are_learned(spark):
    toxic = [(f"{text} i will zonk you", 1) for text, _ in made_up_texts(0, 60)]
    found = learn_insults(spark.createDataFrame(toxic + made_up_texts(0, 300), "text string, toxic int"))
    assert ">zonk" in found


def test_stems_by_chance_are_not_chosen():
    assert choose_stems([("rare", 3, 0), ("sure", 40, 0), ("surel", 40, 0), ("both", 40, 200)], 50, 450, 100_000).keys() == {"surel"}


def test_held_out_documents(spark, data_folder):
    got = document_toxicity(spark, data_folder).where("held_out")
    labels = spark.read.parquet(f"{data_folder}/labels.parquet").select("doc_id", "toxic").dropna()
    rows = got.join(labels, "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    wrong = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) >= 0.9 * len(caught) and sum(wrong) <= 0.01 * len(wrong)
