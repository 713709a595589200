"""Language identification word by word, with a linear-chain conditional random field.

Each line is a chain of words; a line of over a thousand words is several. A word's features are its
prefixes and suffixes, its character n-grams, and which languages count it among their most frequent
words. Learned transitions carry a language across the words that several share, and
forward-backward gives each word's probabilities.

Corpora label documents, not words. So the field is trained on short runs of words from labelled
documents, spliced at random into lines that switch between languages.

Words are separated by ASCII white space, lower-cased and stripped to their letters and marks. Those
without a letter have no language and are passed over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm import crf
from sparkmart.llm.batches import (
    TARGET_CHUNK_BYTES,
    TokenizedTexts,
    code_points,
    iter_chunks,
    lengths_to_offsets,
    segment_ids,
    broadcast_with_worker_cache,
    positions_in_segments,
    set_default_arrow_batch_size,
    split_words,
)
from sparkmart.llm.columns import (
    WHITE_SPACE,
    pack_row_struct,
    select_id_and_text,
    unpack_row_struct,
)
from sparkmart.operators.dedupe import top_per_key
from sparkmart.sources.scratch import materialized

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 1000
LEXICON_WORDS = 1000
MAX_LANGUAGES = 256
# Below a half, so that a text in two languages stays and only a jumble goes.
MIN_SCORE = 0.4

_MAX_SEQUENCE_LENGTH = 1000
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_FEATURE_BITS = 17
_SPANS_PER_DOCUMENT = 4
_MAX_SPAN_LENGTH = 16
_SPANS_PER_LINE = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted field. It takes a megabyte for each language, however much text it saw."""

    languages: list[str]
    lexicons: list[list[str]]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """The words of the texts, and for each the probability of every language."""
        if not self.languages:
            return _extract_words_with_letters(pa.repeat("", len(texts))), np.zeros(
                (0, 1)
            )
        lines = pc.split_pattern(texts, "\n")
        words = _extract_words_with_letters(lines.flatten())
        scores = _features(words.distinct, self.lexicons).scores(self.weights)[
            words.index
        ]
        marginals, _ = crf.forward_backward(
            scores, self.transitions, _build_sequences(words.counts)
        )
        per_text = np.diff(lengths_to_offsets(words.counts)[lines.offsets.to_numpy()])
        return words._replace(counts=per_text), marginals


def fit_language_tagger(
    labelled: DataFrame,
    *,
    sample_documents: int = SAMPLE_DOCUMENTS,
    lexicon_words: int = LEXICON_WORDS,
) -> LanguageTagger:
    """Learn the languages in the column ``lang`` from ``text``.

    The fit takes at most ``sample_documents`` distinct texts of each language, chosen by their
    hash, and from each of them at most 64 words reach the optimiser. Rows with a null label or
    without a letter teach nothing. If no row is left, the model calls every text undetermined.
    """
    with materialized(_sample_per_language(labelled, sample_documents)) as sample:
        lexicons = _build_lexicons(sample, lexicon_words)
        runs = _sample_training_spans(
            sample.filter(F.col("lang").isin(*lexicons))
        ).toArrow()
    if not lexicons:
        return LanguageTagger([], [], np.zeros((0, 0)), np.zeros((0, 0)))

    languages = list(lexicons)
    lists = list(lexicons.values())
    runs = runs.sort_by([(name, "ascending") for name in ("shuffle", "lang", "text")])
    words = _extract_words_with_letters(runs["text"].combine_chunks())
    labels = np.repeat(
        pc.index_in(runs["lang"], pa.array(languages)).to_numpy(), words.counts
    )
    lines = crf.PackedSequences(
        np.add.reduceat(words.counts, range(0, len(runs), _SPANS_PER_LINE))
    )
    shape = len(languages), 2**_FEATURE_BITS + len(languages)
    fitted = crf.fit(
        _features(words.distinct, lists), words.index, labels, lines, shape
    )
    return LanguageTagger(languages, lists, *fitted)


def identify_languages(documents: DataFrame, model: LanguageTagger) -> DataFrame:
    """Add ``lang_pred``, the language of most words, and as ``score`` its expected share of them.

    A null text, or one without a letter, is ``und`` with score 0. Texts of any length are read
    whole, and a tie goes to the language that sorts first. Every row gives one row, whatever its id
    and however often it is repeated, and an empty table gives none. Other columns are kept, unless
    they have one of the two new names.
    """
    shared = _broadcast_model(documents, model)

    @F.arrow_udf("struct<language: string, share: double>")
    def prevailing(texts: pa.Array) -> pa.Array:
        chunks = _iter_inference_chunks(
            [pa.record_batch({"text": texts.fill_null("")})], shared()
        )
        return pa.concat_arrays(
            [_predict_dominant_language(chunk["text"], shared()) for chunk in chunks]
        )

    # A function that is not deterministic is never copied into a later filter and run again there.
    found = documents.withColumn("lang_pred", prevailing.asNondeterministic()("text"))
    return found.withColumns(
        {"lang_pred": F.col("lang_pred.language"), "score": F.col("lang_pred.share")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageTagger,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """The unchanged rows in which one of ``languages`` prevails with at least ``min_score``.

    By default any language of the model will do. Undetermined texts go. All columns are kept,
    whatever their names; all else is as in ``identify_languages``.
    """
    found = identify_languages(pack_row_struct(documents, text=F.col("text")), model)
    is_wanted = F.col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return unpack_row_struct(found.filter(is_wanted & (F.col("score") >= min_score)))


def label_words(documents: DataFrame, model: LanguageTagger) -> DataFrame:
    """Every ``word`` with its ``doc_id``, ``position`` from 0, ``language`` and ``probability``.

    Null texts and those without a letter give no rows, and a repeated row gives its words again.
    Other columns are ignored; all else is as in ``identify_languages``.
    """
    shared = _broadcast_model(documents, model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array(shared().languages, pa.string())
        for chunk in _iter_inference_chunks(batches, shared()):
            words, marginals = shared().label(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(segment_ids(words.counts)),
                    "position": positions_in_segments(words.counts),
                    "word": words.distinct.take(words.index),
                    "language": languages.take(marginals.argmax(axis=1)),
                    "probability": marginals.max(axis=1),
                }
            )

    schema = "doc_id bigint, position bigint, word string, language string, probability double"
    return select_id_and_text(documents).mapInArrow(label, schema)


def _broadcast_model(
    documents: DataFrame, model: LanguageTagger
) -> Callable[[], LanguageTagger]:
    set_default_arrow_batch_size(documents.sparkSession)
    return broadcast_with_worker_cache(
        documents.sparkSession, vars(model), lambda fields: LanguageTagger(**fields)
    )


def _iter_inference_chunks(
    batches: Iterable[pa.RecordBatch], model: LanguageTagger
) -> Iterator[pa.RecordBatch]:
    """The more languages there are, the fewer words a task holds probabilities for at a time."""
    return iter_chunks(
        batches, limit=TARGET_CHUNK_BYTES * 4 // max(len(model.languages), 4)
    )


def _predict_dominant_language(
    texts: pa.Array, model: LanguageTagger
) -> pa.StructArray:
    words, marginals = model.label(texts)
    owners = segment_ids(words.counts)
    votes = np.stack(
        [np.bincount(owners, label, len(texts)) for label in marginals.T], axis=1
    )
    winners = np.where(words.counts > 0, votes.argmax(axis=1), len(model.languages))
    shares = np.minimum(votes.max(axis=1) / np.maximum(words.counts, 1), 1.0)
    names = pa.array([*model.languages, UNDETERMINED]).take(winners)
    return pa.StructArray.from_arrays([names, pa.array(shares)], ["language", "share"])


def _build_sequences(line_lengths: np.ndarray) -> crf.PackedSequences:
    pieces = line_lengths // _MAX_SEQUENCE_LENGTH + 1
    remaining = (
        np.repeat(line_lengths, pieces)
        - positions_in_segments(pieces) * _MAX_SEQUENCE_LENGTH
    )
    return crf.PackedSequences(np.minimum(remaining, _MAX_SEQUENCE_LENGTH))


def _extract_words_with_letters(texts: pa.Array) -> TokenizedTexts:
    raw = split_words(texts)
    stripped = pc.replace_substring_regex(
        pc.utf8_lower(raw.distinct), r"[^\pL\pM]+", ""
    )
    has_letter = pc.match_substring_regex(stripped, r"\pL")
    merged = pc.if_else(has_letter, stripped, None).dictionary_encode()
    index = merged.indices.fill_null(-1).to_numpy()[raw.index]
    counts = np.bincount(segment_ids(raw.counts)[index >= 0], minlength=len(texts))
    return TokenizedTexts(merged.dictionary, index[index >= 0], counts)


def _features(words: pa.Array, lexicons: list[list[str]]) -> crf.SparseFeatures:
    """Hashed n-grams and affixes, followed by one feature for each lexicon."""
    codes, spaces = code_points(words)
    lengths = np.diff(spaces) - 1
    owners = segment_ids(lengths + 1)
    room = spaces[owners + 1] + 1 - np.arange(len(owners))

    holders, ids = [], []
    hashes = np.zeros(len(codes) + 1, np.uint64)
    for size in range(1, _MAX_AFFIX_LENGTH + 2):
        hashes = (hashes[:-1] + codes[size - 1 :]) * _HASH_MULTIPLIER
        buckets = (hashes >> 64 - _FEATURE_BITS).view(np.int64)
        if size <= _MAX_NGRAM_LENGTH:
            starts = np.flatnonzero(room >= size)
        else:
            # Longer n-grams count only with the space before or after the word: as its affixes.
            fits = np.flatnonzero(lengths >= size - 1)
            starts = np.concatenate([spaces[fits], spaces[fits + 1] + 1 - size])
        holders.append(owners[starts])
        ids.append(buckets[starts])
    for number, lexicon in enumerate(lexicons):
        holders.append(np.flatnonzero(pc.is_in(words, pa.array(lexicon, pa.string()))))
        ids.append(np.full(len(holders[-1]), 2**_FEATURE_BITS + number))
    return crf.SparseFeatures(np.concatenate(holders), np.concatenate(ids))


def _sample_per_language(labelled: DataFrame, per_language: int) -> DataFrame:
    """A filter on the hash leaves about twice as many texts as needed, so few are shuffled."""
    usable = labelled.select("lang", "text").dropna()
    sizes = (
        usable.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    shares = chain.from_iterable(
        (F.lit(name), F.lit(2 * per_language / n)) for name, n in sizes
    )
    drawn = usable.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    limit = F.create_map(*shares).cast("map<string, double>")[F.col("lang")]
    few = (
        drawn.filter(F.col("draw") <= limit)
        .filter(F.col("text").rlike(r"\p{L}"))
        .distinct()
    )
    chosen = top_per_key(few, ["lang"], ["draw", "text"], per_language, "place")
    return chosen.select("lang", "text")


def _build_lexicons(sample: DataFrame, size: int) -> dict[str, list[str]]:
    """The most frequent words of each language, with the languages in order."""

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _extract_words_with_letters(chunk["text"])
            languages = chunk["lang"].take(segment_ids(words.counts))
            yield pa.record_batch(
                {"lang": languages, "word": words.distinct.take(words.index)}
            )

    listed = sample.mapInArrow(list_words, "lang string, word string")
    counts = listed.groupBy("lang", "word").count()
    top = top_per_key(counts, ["lang"], [F.desc("count"), "word"], size, "place")
    return dict(
        sorted(top.groupBy("lang").agg(F.sort_array(F.collect_list("word"))).collect())
    )


def _sample_training_spans(sample: DataFrame) -> DataFrame:
    """Runs of words of random lengths from random places, with a key to ``shuffle`` them by."""
    words = F.filter(
        F.split("text", f"[{WHITE_SPACE}]+"), lambda word: word.rlike(r"\p{L}")
    )
    keys = F.array(
        *[F.xxhash64("text", F.lit(run)) for run in range(_SPANS_PER_DOCUMENT)]
    )
    drawn = sample.select(
        "lang", words.alias("words"), F.explode(keys).alias("shuffle")
    )
    start = F.pmod(F.hash("shuffle"), F.size("words")) + 1
    length = F.pmod("shuffle", F.lit(_MAX_SPAN_LENGTH)).cast("int") + 1
    run = F.array_join(F.slice("words", start, length), " ")
    return drawn.select("lang", "shuffle", run.alias("text"))
