"""The corpus pipeline, stage by stage and as a whole, on small tables with odd rows."""

import random

import pytest

from corpus_pipeline import COLUMNS, STAGES, drop_near_duplicates, keep_good, keep_known_languages, mix_sources, pack, run

# Two columns more than documents have, under names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, component_id string"
ENGLISH = "the a house river old green walks over under bridge near small garden where people often talk about rain".split()
SPANISH = "la casa grande donde vive una familia con muchos perros cerca del puente viejo y verde siempre llueve".split()


def _row(i, text, lang="en", source="web"):
    return i, text, lang, source, len(text or ""), "own", "own"


def _texts(words, count, seed):
    r = random.Random(seed)
    return [" ".join(r.choices(words, k=60)) for _ in range(count)]


# Made-up documents: 0-59 clean, 60-89 noise that the labels call bad, then odd ones.
CLEAN = [_row(i, t, lang, f"s{i % 3}") for i, (t, lang) in enumerate(
    [(t, "en") for t in _texts(ENGLISH, 30, 1)] + [(t, "es") for t in _texts(SPANISH, 30, 2)])]
NOISE = [_row(60 + i, t) for i, t in enumerate(_texts(["@@##", "0x00", "~~~~", "%%%", "|||"], 30, 3))]
ODD = [_row(90, None), _row(91, ""), _row(92, CLEAN[0][1]), CLEAN[1], _row(93, CLEAN[2][1].upper(), None, None),
       _row(94, " ".join(_texts(ENGLISH, 400, 4))), (None,) * 7]


def _folder(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r[0] < 60), 0) for r in CLEAN + NOISE if rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("documents"), CLEAN + NOISE + ODD)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _ids(df):
    return sorted(r[0] for r in df.select("doc_id").collect() if r[0] is not None)


def test_quality_stage_drops_noise_and_keeps_clean_documents(spark, docs, folder):
    kept = keep_good(spark, docs, folder)
    assert kept.columns == COLUMNS
    ids = set(_ids(kept))
    assert set(range(60)) <= ids and not ids & set(range(60, 90)) and 94 in ids


def test_language_stage_fills_in_languages_and_drops_texts_without_letters(spark, docs, folder):
    kept = keep_known_languages(spark, docs.where("doc_id < 60 or doc_id >= 90 or doc_id is null"), folder)
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert kept.columns == COLUMNS and set(found) == {*range(60), 92, 93, 94}
    assert found[93] == "en"


def test_one_document_of_a_group_stays(spark, docs, folder):
    kept = drop_near_duplicates(spark, docs, folder)
    ids = _ids(kept)
    assert kept.columns == COLUMNS and len(ids) == len(set(ids))
    assert set(range(60)) <= set(ids) and not {91, 92, 93} & set(ids)
    assert 90 in ids  # of the texts without words, the one with the least id


def test_a_group_without_ids_keeps_one_document(spark, docs, folder):
    # Made-up rows: a text that only rows without an id have, and one that document 5 has too.
    text = " ".join(_texts(ENGLISH, 1, 9))
    rows = [_row(None, text), _row(None, text.upper()), _row(None, text), _row(None, CLEAN[5][1]), CLEAN[5]]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), folder).collect()
    assert sorted((r.doc_id or -1, r.text.lower()) for r in kept) == [(-1, text), (5, CLEAN[5][1])]


def test_mixing_stage_repeats_whole_documents(spark, docs, folder):
    mixed = mix_sources(spark, docs, folder)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = mixed.collect()
    assert mixed.columns == COLUMNS and all(texts[r.doc_id] == r.text for r in rows)
    words = sum(len((t or "").split()) for t in texts.values()) + len(CLEAN[1][1].split())
    assert sum(len((r.text or "").split()) for r in rows) <= 2 * words


def test_packing_stage_holds_every_row(spark, docs, folder):
    rows = pack(spark, docs, folder).collect()
    assert sum(r.start == 0 for r in rows) == docs.count()
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)


def test_the_whole_pipeline(spark, folder):
    ids = {r.doc_id for r in run(spark, folder).collect()}
    assert ids <= {*range(60), 94} and len(ids) > 40


def test_empty_tables(spark, tmp_path):
    folder = _folder(spark, tmp_path, [])
    empty = spark.read.parquet(f"{folder}/documents.parquet")
    assert all(stage(spark, empty, folder).count() == 0 for _, stage in STAGES)
    assert run(spark, folder).count() == 0
