"""Corpus operators against brute force, on small rows made up for the tests.

Texts include null, empty and repeated ones, and secrets that are invented.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from martlayer.llm import (language_id, licenses, mixing, piece_encoding, repeated_passages, secrets,
                           shingles, similarity_join, transcripts, vector_links)

WORDS = ["sun", "moon", "Tree", "été", "river,", "stone.", "cloud", "bird", "日本", "of", "the", "and"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(7)
    texts = [" ".join(draw.choice(WORDS) for _ in range(draw.randint(0, 120))) for _ in range(60)]
    near = [" ".join([*t.split()[:-1], "changed"]) for t in texts[:20]]
    odd = [None, "", " \n ", "one", "one two", texts[0], texts[0], "x" * 3000, "  two  spaces ▁ ", "\nline\n\nends\n"]
    return [(k, t, f"s{k % 3}" if k % 7 else None) for k, t in enumerate([*texts, *near, *odd])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns named like those the operators make.
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, size int, node string")


def test_tokens_are_those_of_the_library(docs, rows):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE))
    found = {r.doc_id: (r.ids, r.decoded) for r in piece_encoding.encoded_documents(docs, piece_encoding.read_model()).collect()}
    for doc_id, text, _ in rows:
        ids = library.encode(text or "")
        assert found[doc_id] == (ids, library.decode(ids)), text


def test_repeated_passages_go_and_nothing_else(docs, rows):
    length, texts = 40, [(t or "").encode() for _, t, _ in rows]
    seen = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeats(docs, length).collect()}
    for (doc_id, _, _), text in zip(rows, texts):
        gone = {q for p in range(len(text) - length + 1) if seen[text[p:p + length]] > 1 for q in range(p, p + length)}
        assert found[doc_id] == bytes(b for q, b in enumerate(text) if q not in gone)


def test_one_of_many_copies_speaks_for_a_passage(spark):
    draw = random.Random(11)
    text = " ".join(draw.choice(WORDS) for _ in range(60))
    made = spark.createDataFrame([(k, text) for k in range(50)] + [(50, text[:150] + " changed " + text[150:])], "doc_id long, text string")
    known = repeated_passages.known_stretches(made, 40).where("named and settled")
    speakers = Counter((r.first, r.last) for r in known.where("doc_id < 50").collect())
    assert speakers and set(speakers.values()) == {1}


@pytest.mark.parametrize("words, percent, tile", [(3, 90, 4000), (5, 80, 7)])
def test_similar_documents_are_grouped(docs, rows, monkeypatch, words, percent, tile):
    monkeypatch.setattr(similarity_join, "TILE_ROWS", tile)
    sets, group = [], list(range(len(rows)))
    for _, text, _ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[k:k + words]) for k in range(max(len(found) - words + 1, min(len(found), 1)))})
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min(k for k, h in enumerate(group) if h == g) for g in group}
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in similarity_join.similar_documents(docs, words, percent).collect()}
    assert found == {(k, len(sets[k]), first[g]) for k, g in enumerate(group)}


def test_shingling_many_texts_takes_little_memory():
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS, k=400)) for _ in range(2000)]
    shingles.shingle_sets(texts[:1], 5)
    tracemalloc.start()
    found = shingles.shingle_sets(texts, 5)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 60 << 20
    assert all(np.array_equal(s, shingles.shingle_sets([t], 5)[0]) for s, t in zip(found[::100], texts[::100]))


def test_secrets_are_found_and_masked(spark):
    key = "AKIA" + "Q7" * 8  # invented
    made = spark.createDataFrame([(1, f'é password = "hunter22" and {key}'), (2, "token: abc, token=abcdef1"), (3, None),
                                  (4, "f" * 23 + " " + "0f" * 12)], "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.secret_spans(made).collect()}
    assert spans == {1: [("assign", 2, 22), ("access", 28, 48)], 2: [("assign", 12, 25)], 3: [], 4: [("hex", 24, 48)]}
    masked = {r.doc_id: r.text for r in secrets.masked_documents(made).collect()}
    assert masked[1] == 'é password = "[secret]" and [secret]' and masked[3] is None


def test_private_keys_are_masked_whole(spark):
    # Invented: random letters between the lines of a key file.
    draw = random.Random(5)
    lines = ["".join(draw.choices("ABCxyz019+/", k=k)) for k in (64, 64, 64, 22)]
    lines[-1] += "=="
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    keys = ["\n".join([begin, *lines, end]), "\\n".join([begin, *lines, end]), "\r\n".join([begin, fields, *lines, end]),
            "\n".join([begin, *lines]), "\n".join([begin, fields, *lines]), "\\n".join([begin, *lines]),
            "\n".join([begin, *lines[:2], lines[2][:9]]), begin]
    made = spark.createDataFrame([(k, f"é before\n{key}\n\nText after it.") for k, key in enumerate(keys)]
                                 + [(len(keys), f"{keys[3]}\n\nBetween.\n{keys[0]}\n{keys[0]}")], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secrets.masked_documents(made).collect()}
    assert masked.pop(len(keys)) == "[secret]\n\nBetween.\n[secret]\n[secret]"
    assert masked == {k: "é before\n[secret]\n\nText after it." for k in range(len(keys))}
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "private_key"] for r in secrets.secret_spans(made).collect()}
    assert all(spans[k] == [(9, 9 + len(key))] for k, key in enumerate(keys))


def test_languages_of_texts_not_learnt_from(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.predicted(docs.where("doc_id % 3 = 0"), language_id.fit(docs.where("doc_id % 3 != 0")))
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()
    empty = spark.createDataFrame([(1, None), (2, ""), (3, "12 $")], "doc_id long, text string")
    model = language_id.fit(docs.limit(0))
    assert {tuple(r)[2:] for r in language_id.predicted(empty, model).collect()} == {("und", 0.0, True)}


def test_copies_of_a_text_teach_once(spark, rows):
    texts = sorted({t for _, t, _ in rows if t})
    once = language_id.fit(spark.createDataFrame([("xx", t) for t in texts], "lang string, text string"))
    often = language_id.fit(spark.createDataFrame([("xx", t) for t in texts + texts[-1:] * 300], "lang string, text string"))
    assert np.allclose(once.idf, often.idf)


def test_texts_in_unlearnt_languages_go(spark, data_root):
    # Sentences made up for the test.
    foreign = ["De kinderen spelen in de tuin terwijl hun moeder in de keuken een taart bakt voor het feest van morgen. Het weer "
               "is vandaag niet zo mooi, maar volgens de krant wordt het in het weekend weer warm en droog.",
               "I bambini giocano nel giardino mentre la loro madre prepara in cucina una torta per la festa di domani. Oggi il "
               "tempo non è molto bello, ma secondo il giornale nel fine settimana tornerà il sole.",
               "Dzieci bawią się w ogrodzie, a ich matka piecze w kuchni ciasto na jutrzejsze przyjęcie. Dzisiaj pogoda nie jest "
               "zbyt ładna, ale według gazety w weekend znowu będzie ciepło i sucho."]
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.fit(docs.where("doc_id % 3 != 0"))
    made = spark.createDataFrame(list(enumerate(foreign)), "doc_id long, text string")
    assert [r.rejected for r in language_id.predicted(made, model).collect()] == [True] * 3
    clean = language_id.predicted(docs.where("doc_id % 3 = 0"), model)
    assert clean.where("rejected").count() <= 0.01 * clean.count()


def test_sources_meet_their_targets(docs, rows):
    sized = mixing.sized_documents(docs)
    plan = mixing.training_plan(sized, sized).collect()
    taken, target = Counter(), {}
    for r in plan:
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
        assert r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in plan))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_training_order_outlasts_storage(spark, docs, tmp_path):
    mixed = mixing.mixed_documents(docs.where("text is not null"))
    mixed.write.option("maxRecordsPerFile", 7).parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    tokens = corpus_pipeline.token_ids(spark, stored, "").orderBy("position").collect()
    assert [r.position for r in tokens] == list(range(mixed.count())) and len(stored.inputFiles()) > 7
    sized = mixing.sized_documents(docs)
    due = {r.row.doc_id: r.positions for r in mixing.training_plan(sized, sized).collect()}
    seen, order = Counter(), []
    for r in tokens:
        order.append(due[r.doc_id][seen[r.doc_id]])
        seen[r.doc_id] += 1
    assert order == sorted(order)


def test_vectors_link_by_exact_cosine(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 32))
    near = base[:20] + draw.normal(size=(20, 32)) * np.linspace(0.05, 0.3, 20)[:, None]
    values = [*np.vstack([base, near, base[:3]]).astype(np.float32).tolist(), None, [0.0] * 32, [float("nan")] * 32, [None] * 32]
    made = spark.createDataFrame([(k, v, k % 2 if k < 40 else k % 20 % 2) for k, v in enumerate(values)],
                                 "vec_id long, embedding array<float>, label int")
    label = {r.vec_id: r.label for r in made.collect()}
    unit = np.array(values[:63], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = Counter(a for a, b in zip(*np.nonzero(unit @ unit.T >= 0.98)) if a != b and label[a] == label[b])
    found = {r.vec_id: r.n_links for r in vector_links.linked_vectors(made).collect()}
    assert found == {k: links[k] for k in range(len(values))} and sum(links.values()) > 10


def test_licences_in_other_spelling(spark):
    text = (licenses.Path(licenses.__file__).parent / "license_texts" / "MIT.txt").read_text().upper()
    made = spark.createDataFrame([(1, text.replace("LICENSE", "LICENCE")), (2, "Words.\nreleased under the MIT licence\n"), (3, None)],
                                 "doc_id long, text string")
    found = {(r.doc_id, r.license, r.whole_text) for r in licenses.license_matches(made, licenses.known_licenses(spark)).collect()}
    assert found == {(1, "MIT", True), (2, "MIT", False)}


def test_whole_licences_are_known(spark):
    folder = licenses.Path(licenses.__file__).parent / "license_texts"
    text = {f.stem: f.read_text() for f in folder.glob("*.txt")}
    made = {name: t for name, t in text.items()}
    # Owners and titles are made up for the test.
    made |= {"MIT 2": text["MIT"].replace("MIT License", "The MIT License (MIT)", 1), "MIT 3": text["MIT"].replace("MIT License", "", 1),
             "Apache-2.0 2": text["Apache-2.0"].split("APPENDIX")[0],
             "BSD-3-Clause 2": "BSD 3-Clause License\n" + text["BSD-3-Clause"].replace("the University", "Some Company").replace(
                 "THE REGENTS AND", "THE COPYRIGHT HOLDERS AND").replace("THE REGENTS OR", "THE COPYRIGHT OWNER OR").replace("1. ", "* "),
             "BSD-3-Clause 3": text["BSD-3-Clause"].replace("the University", "Some Company, " * 40 + "Another").replace(
                 "THE REGENTS AND", "SOME COMPANY, " * 40 + "AND").replace("THE REGENTS OR", "SOME COMPANY, " * 40 + "OR"),
             "GPL-2.0 2": text["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                                                  "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")}
    docs = spark.createDataFrame(list(made.items()), "doc_id string, text string")
    found = {(r.doc_id, r.license) for r in licenses.license_matches(docs, licenses.known_licenses(spark)).where("whole_text").collect()}
    assert found == {(name, name.split()[0]) for name in made} and {"Apache-2.0", "BSD-2-Clause", "GPL-3.0", "MPL-2.0"} <= set(text)


def test_roles_without_markers(spark):
    # Invented chat turns.
    chat = "User: how are you?\n\nBot: fine, thanks.\nAnd you?\n\nUser: well."
    learnt = spark.createDataFrame([(chat, [2, 4, 5, 2])] * 5, "transcript string, states array<int>")
    model = transcripts.learn(learnt)
    made = spark.createDataFrame([("User: hello?\n\nfine, thanks.\n\nUser: bye.",), (None,)], "transcript string")
    turns = [[t.role for t in r.turns] for r in transcripts.parsed(made, model).collect()]
    assert turns == [["user", "assistant", "user"], []]


def test_empty_table(spark, docs):
    none = docs.where("false")
    assert similarity_join.similar_documents(none).count() == repeated_passages.without_repeats(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0


def test_digest_of_removed_text_is_stable(docs):
    kept = repeated_passages.without_repeats(docs, 40)
    assert [hashlib.sha256(bytes(r.kept)).hexdigest() for r in kept.orderBy("doc_id").collect()] == [
        hashlib.sha256(bytes(r.kept)).hexdigest() for r in kept.orderBy("doc_id").collect()]
