"""Filters and personal data, against plain Python, labels held out, and made-up texts."""

import random
import re

import corpus_pipeline
from pyspark.sql import functions as F

from quarry.llm import privacy, quality_model, quality_rules, toxicity, url_reputation


def test_grammar_tells_clauses_apart():
    model = toxicity.ToxicityModel()
    found = lambda text: dict(zip(toxicity.PATTERNS, model.patterns(text)))
    assert found("You are an idiot.")["aimed"] == 1
    assert found("What an idiot!")["insult"] == 1
    assert found("He is not an idiot.")["negated"] == 1
    assert found("Someone said: idiot")["insult"] == 1  # the colon ends the reporting clause
    assert found("Someone said idiot")["reported"] == 1
    assert found("We will kill you.")["threat"] == 1
    assert sum(found("We will kill time. You read.").values()) == 0
    assert model.score("You idiot") > model.score("not an idiot") > model.score(None) == model.score("")


# made up for this test: a threat, its negation and a harmless sentence in four languages
THREATS = [("I will kill you.", "I will not kill you.", "You will kill time."),
           ("Ich werde dich töten.", "Ich werde dich nicht töten.", "Du wirst Zeit haben."),
           ("Je vais te tuer.", "Je ne vais pas te tuer.", "Tu vas tuer le temps."),
           ("Voy a matarte.", "No voy a matarte.", "Vas a tener tiempo.")]


def test_one_clear_clause_is_enough(spark, sf01):
    root = sf01.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    for model in (toxicity.ToxicityModel(), toxicity.fit(docs, labels)):
        for threat, negated, harmless in THREATS:
            assert model.score(threat) >= 0.5 > max(model.score(negated), model.score(harmless)), threat
        assert model.score("You are an idiot.") >= 0.5 > model.score("You are not an idiot.")


def test_toxicity_on_held_out_labels(spark, sf01, odd_docs, no_docs):
    rows = toxicity.document_toxicity(spark, sf01).where("held_out") \
        .join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.9 * len(rows) > 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = [r[0] for r in odd_docs.select(toxicity.fit(no_docs, labels).column()).collect()]
    assert len(scores) == 10 and all(0 <= s < 0.5 for s in scores)


def test_toxic_texts_are_found_in_every_language(spark, sf01):
    root = sf01.replace("sf0.01", "sf0.1")
    rows = toxicity.document_toxicity(spark, root).where("held_out") \
        .join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id") \
        .join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id") \
        .groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).collect()
    found = {(r.lang, r.toxic): r.share for r in rows}
    assert {lang for lang, _ in found} == {"de", "en", "es", "fr"}
    assert all(share >= 0.8 if toxic else share <= 0.05 for (_, toxic), share in found.items()), found


def test_quality_model_agrees_with_labels_it_never_saw(spark, sf01, odd_docs, no_docs):
    rows = quality_model.document_quality_scores(spark, sf01) \
        .join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) >= 0.95 * len(rows) > 0
    scores = dict(odd_docs.select("doc_id", quality_model.fit(no_docs).column()).collect())
    assert scores[0] == scores[1] == scores[2] == 0.0 and scores[3] == 0.5


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {w for w in set(windows) if windows.count(w) > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_quality_counts(spark, odd_docs, no_docs):
    draw = random.Random(4)
    texts = ["".join(draw.choice(["a ", "b ", "c\n", "# ", "é\t"]) for _ in range(draw.randint(0, 60))) for _ in range(80)]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string") \
        .union(odd_docs.where("doc_id <> 8").select("doc_id", "text"))
    rows = {r.doc_id: r for r in quality_rules.judge_texts(docs).collect()}
    for d in docs.collect():
        r = rows[d.doc_id]
        want = plain_counts(d.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.kept and r.base_failed)
    assert quality_rules.judge_texts(no_docs).count() == 0
    plan = quality_rules.judge_texts(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_url_rules_and_reputation(spark):
    urls = {1: "https://A.example.ORG/es/1?x#y", 2: "http://shop.example.org/en/19", 3: "http://x.org/a", 4: "http://x.org",
            5: "no url", 6: None, 7: "http://bad.net/p#://z/q", 8: "http://fine.net?q=/x", 9: "ftp://rare.net/",
            10: "a#b://Late.net/c?d"}
    pages = spark.createDataFrame([(k, v, "h") for k, v in urls.items()], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([("bad.net", 0)] * 60 + [("fine.net", 1)] * 60 + [("rare.net", 0)], "host string, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert got == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("shop.example.org", "/en/19", "example.org/en/1", "block"),
        3: ("x.org", "/a", "org/", "allow"), 4: ("x.org", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("bad.net", "/p", None, "block"), 8: ("fine.net", "", None, "allow"),
        9: ("rare.net", "/", None, "allow"), 10: ("late.net", "/c", None, "allow")}
    assert url_reputation.judge_urls(pages, outcomes.where("good > 1")).count() == len(urls)


def test_personal_data_patterns():
    # addresses and numbers made up for this test
    text = "mail a.b@c-d.example.com or 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111 or +1 (555) 010-9999."
    found = [(privacy.KINDS[k], text[a:b]) for a, b, k in privacy.personal_data(text)]
    assert found == [("email", "a.b@c-d.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]
    assert privacy.personal_data("0" * 5000 + "1.2.3.4")[0][:2] == (0, 5007)
    assert privacy.personal_data(None) == privacy.personal_data("") == []
    assert len(privacy.personal_data("9" * 100_000 + "@" * 1000)) == 0


def test_personal_data_equals_the_plain_patterns():
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda d, m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda d, m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda d, m: 14 <= len(d) <= 19 and luhn(d)),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda d, m: 10 <= len(d) <= 15)]

    def luhn(digits):
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(v - 9 * (v > 9) for v in values) % 10 == 0

    draw = random.Random(6)
    for _ in range(4000):
        text = "".join(draw.choice(["1", "0", "42", "255", "4111111111111111", ".", "-", " ", "+", "@", "a", "é", "(", "\n"])
                       for _ in range(draw.randrange(40)))
        want = sorted((m.start(), k, m.end()) for k, (pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text)
                      if holds(re.sub("[^0-9]", "", m[0]), m[0]))
        assert [(a, k, b) for a, b, k in privacy.personal_data(text)] == want, text


def test_texts_without_personal_data_stay(spark, sf01):
    for root in (sf01, sf01.replace("sf0.01", "sf0.1")):
        found = privacy.find_spans(spark.read.parquet(f"{root}/documents.parquet")).where(F.size("spans") == 0)
        assert found.where(F.size("terms") > 0).count() <= 0.005 * found.count()


def test_terms_that_reveal_a_person_are_removed(spark, odd_docs, no_docs):
    # names and addresses made up for this test
    near = ["{} asks Zorblatt about gardens, write to jo@zor.example.com now".format(w) for w in ("Anna", "Bert", "Carl", "Dora")]
    copies = ["Quibble again, mail to ed@far.example.com today"] * 5
    rest = [f"people write about gardens now and today number {i}" for i in range(60)] + ["Only Zorblatt stands here"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(near + copies + rest)], "doc_id long, text string, _doc int")
    clean = {r.doc_id: r.text for r in privacy.redacted(docs).collect()}
    assert clean[0] == "Anna [term] [term] about gardens, write to [email] now"
    assert clean[4] == "Quibble again, mail to [email] today"
    assert clean[len(near + copies + rest) - 1] == "Only [term] stands here"
    assert clean[20] == rest[20 - 9]
    assert privacy.redacted(no_docs).count() == 0
    everywhere = docs.where("doc_id < 4")  # all of these texts name the same address
    assert privacy.revealing_terms(everywhere).count() == 0
    odd = {r.doc_id: r for r in privacy.redacted(odd_docs).collect()}
    assert odd[0].text is None and all(odd[r.doc_id].text == r.text for r in odd_docs.collect())


def test_names_in_one_or_two_texts_are_removed(spark):
    # names and addresses made up for this test
    far = " people write about gardens" * 20
    footer = ". Sent by Kvist, office@kvi.example.com"
    texts = [f"Bo was here.{far} jo@zor.example.com", f"Then{far} as Bo said to jo@zor.example.com",
             f"Quibble{far} ed@far.example.com"]
    texts += [f"people write about gardens then here as to was said by number {'abcdefghij'[i % 10] * (i // 10 + 1)}"
              + footer * (i % 10 == 0) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.redacted(docs).collect()}
    assert clean[0] == f"[term] was here.{far} [email]"
    assert clean[1] == f"Then{far} as [term] said to [email]"
    assert clean[2] == f"[term]{far} [email]"
    assert clean[3].endswith(". [term] by [term], [email]")
    assert clean[4] == texts[4]


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == docs.columns
    clean = labels.where("quality = 1 and toxic = 0")
    assert kept.join(clean, "doc_id").count() >= 0.98 * clean.join(docs, "doc_id").count()
    pieces = corpus_pipeline.run(spark, sf001)
    assert 0 < pieces.select("doc_id").distinct().count() <= kept.count()
    assert pieces.agg(F.max("length")).first()[0] <= 2048


def test_later_stages_on_odd_tables(spark, sf001, odd_docs, no_docs):
    stages = dict(corpus_pipeline.STAGES)
    docs = odd_docs.withColumn("doc_id", F.when(F.col("doc_id") != 9, F.col("doc_id")))
    kept = stages["near copies"](spark, docs.union(docs.where("doc_id = 7")), sf001)
    assert kept.columns == docs.columns
    # null, empty and blank texts are copies of each other, as are 5 and 6; 9 lost its id
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, -1, 3, 4, 5, 7, 8]
    clean = stages["personal data"](spark, kept, sf001)
    assert sorted(r.text or "" for r in clean.collect()) == sorted(r.text or "" for r in kept.collect())
    assert {r.doc_id for r in stages["packing"](spark, clean, sf001).collect()} >= {3, 4, 5, 7, 8}
    for stage in stages.values():
        assert stage(spark, no_docs, sf001).count() == 0


def test_near_copies_are_left_out_without_shuffling_texts(spark, capsys):
    words = F.concat_ws(" ", *[F.md5(F.concat("source", F.lit(i))) for i in range(4)])
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.greatest("id", F.lit(3)).cast("string").alias("source")) \
        .withColumn("text", words)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the ids of all documents take
    try:
        kept = corpus_pipeline.drop_near_copies(spark, docs, "")
        kept.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert kept.count() == 19_997 and kept.where("doc_id in (1, 2, 3)").isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_personal_data_is_removed_without_shuffling_texts(spark, capsys):
    # names and addresses made up for this test
    texts = [f"Quibble{' people write about gardens' * 20} ed@far.example.com"]
    texts += [f"people write about gardens by number {'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")  # less than the texts take
    try:
        clean = privacy.redacted(docs)
        capsys.readouterr()
        clean.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert clean.where("doc_id = 0").first().text.startswith("[term] people")
        assert clean.count() == len(texts)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
