"""Language identification on held-out texts and on odd rows."""

import random

from pyspark.sql import functions as F

from millpulse.llm.language import identify_language, train_trigrams

WORDS = {"en": "the and with that from ought which house there".split(), "de": "der die und nicht auch schon über straße".split(),
         "fr": "les des une avec château être où français".split()}


def made_up(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_fuses_evidence(spark):
    # Texts, hosts and declarations made up for the test.
    rng = random.Random(3)
    train = spark.createDataFrame([(made_up(rng, l, 30), l) for l in WORDS for _ in range(40)] + [(None, "en"), ("x", None)],
                                  "text string, lang string")
    languages = list(WORDS)
    model = train_trigrams(train, languages)
    rows = [(i, made_up(rng, l, 12), None, "www.%s.example" % l, l) for i, l in enumerate(languages * 30)]
    rows += [(1000, "xx q", "de-AT", None, "de"), (1001, "xx q", "fr", None, "fr"), (1002, None, "en", "www.en.example", "und"),
             (1003, "", "en", None, "und"), (1004, "東京都は日本の首都です。" * 9, "en", "www.en.example", "und"),
             (1005, "zq zq", None, "www.de.example", "de"), (1006, "the and with that house", "fr", "www.fr.example", "en"),
             (1005, "zq zq", None, "www.de.example", "de")]
    df = spark.createDataFrame(rows, "id long, text string, declared string, host string, language string")
    want = df.withColumnRenamed("language", "want")
    clashing = want.withColumns({"confidence": F.lit("x"), "host_prior": F.lit(1), "suffix_score": F.lit(2)})
    out = identify_language(clashing, model, languages, F.col("text"), F.col("declared"),
                            F.col("host"), F.substring_index("host", ".", -1), 0.4)
    assert out.columns == ["id", "text", "declared", "host", "want", "host_prior", "suffix_score", "language", "confidence"]
    assert [tuple(r) for r in out.where("language != want").select("id", "want", "language", "confidence").collect()] == []
    assert out.count() == len(rows)
    assert identify_language(want.limit(0), model, languages, F.col("text")).count() == 0
