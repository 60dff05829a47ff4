"""Language identification on texts held out from training."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplog.llm import language
from tests.llm.conftest import SCHEMA

# syllables of made-up languages
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "no"], "bb": ["sch", "ung", "er", "ein", "pf"], "cc": ["ção", "lh", "ei", "os", "qu"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.randrange(20, 200)), lang, "s", 1) for i in range(240) for lang in SYLLABLES]
    rows += [(900 + i, text(rng, "aa", 100), "bb", "s", 1) for i in range(8)]  # wrong labels
    rows += [(999, None, "aa", "s", 1), (998, "123", "bb", "s", 1), (997, "ka lo", None, "s", 1)]
    return language.fit(spark.createDataFrame(rows, SCHEMA))


def test_held_out_texts_are_recognised(spark, model):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, rng.randrange(5, 100)), lang, "s", 1) for i, lang in enumerate(sorted(SYLLABLES) * 100)]
    got = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert sum(got[r[0]]["lang_pred"] == r[2] for r in rows) >= 0.99 * len(rows)
    assert not any(r["rejected"] for r in got.values())
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_far_texts_are_rejected(spark, model):
    docs = spark.createDataFrame([(1, "Жили были дед и баба " * 9, None, None, 0), (2, "xzxz vwvw " * 50, None, None, 0)], SCHEMA)
    got = language.identify(docs, model).collect()
    assert all(r["rejected"] for r in got), (got, model.least_cosine)


# common words of languages that share letters; texts are drawn from them
WORDS = {
    "en": "the of and to in is that for it was on are with as his they at be this from have or by one had not but what all were when we there can said which their time will how about out many then them these some her would make like him into has look two more write go see number no way could people than first water been call who its now find long down day did get come made may part",
    "fr": "le de un être et à il avoir ne je son que se qui ce dans en du elle au pour pas vous par sur faire plus dire me on mon lui nous comme mais pouvoir avec tout aller voir bien où sans tu ou leur homme si deux mari moi vouloir femme venir quand grand celui notre depuis jour petit même toujours heure chose encore monde après savoir falloir autre beaucoup rendre tenir porter parler",
    "es": "el de que y a en un ser se no haber por con su para como estar tener le lo todo pero más hacer o poder decir este ir otro ese si me ya ver porque dar cuando él muy sin vez mucho saber qué sobre mi alguno mismo yo también hasta año dos querer entre así primero desde grande eso ni nos llegar pasar tiempo ella sí día uno bien poco deber entonces poner cosa tanto hombre parecer nuestro",
    "it": "il di che è la e un a per in una mi sono ho non ma lo ha le si ti i con cosa se io come da ci no questo qui hai sei del bene tu sì me più al mio c'è perché lei solo te era gli tutto della così mia ne questa fare quando ora fatto essere so mai chi o alla tutti molto dei anche detto quello va niente grazie lui voglio abbiamo stato nel suo dove posso oh prima allora siamo poi ogni",
}


def test_a_related_language_that_was_not_learned_is_rejected(spark):
    rng = random.Random(3)

    def drawn(lang, n):
        return " ".join(rng.choices(WORDS[lang].split(), k=n))

    labelled = [(i, drawn(lang, rng.randrange(20, 300)), lang, "s", 1) for i in range(200) for lang in ("en", "fr", "es")]
    model = language.fit(spark.createDataFrame(labelled, SCHEMA))
    rows = [(i, drawn(lang, rng.randrange(60, 300)), lang, "s", 1) for i, lang in enumerate(sorted(WORDS) * 50)]
    rows += [(i, drawn(lang, rng.randrange(5, 20)), lang, "s", 1) for i, lang in enumerate(["en", "fr", "es"] * 50, 200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r["doc_id"] for r in language.identify(docs, model).where("not rejected").collect()}
    assert sum(r[0] in kept for r in rows if r[2] == "it") <= 2
    assert sum(r[0] in kept for r in rows if r[2] != "it") >= 297
    assert {r["doc_id"] for r in language.keep_recognised(docs, model).collect()} == kept


def test_copies_of_a_text_count_once_in_training(spark):
    rng = random.Random(4)
    texts = [(text(rng, lang, 60), lang) for lang in ("aa", "bb") for _ in range(100)]
    odd = spark.createDataFrame([(f"zuzu vava {i}",) for i in range(2000)], "text string")
    first = odd.orderBy(F.shiftrightunsigned(F.xxhash64("text"), 1)).first()["text"]  # the first to be chosen
    labelled = [(i, t, lang, "s", 1) for i, (t, lang) in enumerate(texts + [(first, "aa")] * 1000)]
    model = language.fit(spark.createDataFrame(labelled, SCHEMA), texts=50)
    docs = spark.createDataFrame([(i, text(rng, "aa", 60), "aa", "s", 1) for i in range(50)], SCHEMA)
    got = language.identify(docs, model).collect()
    assert all(r["lang_pred"] == "aa" and not r["rejected"] for r in got)


def test_odd_rows(odd_docs, no_docs, model):
    got = language.identify(odd_docs, model).collect()
    texts = odd_docs.collect()
    assert len(got) == len(texts)
    unknown = sum(not any(c.isalpha() for c in r["text"] or "") for r in texts)
    assert sum(r["lang_pred"] == "und" for r in got) == unknown
    assert all(r["score"] == 0 and r["rejected"] for r in got if r["lang_pred"] == "und")
    assert language.identify(no_docs, model).count() == 0
    assert language.fit(no_docs) is None
    assert {r["lang_pred"] for r in language.identify(odd_docs, None).collect()} == {"und"}
    assert language.keep_recognised(odd_docs, None).count() == len(texts)  # no labels: nothing is dropped
