"""Score documents with a hierarchical Pitman-Yor bigram language model.

The model and its Chinese restaurant process terminology follow Teh, "A hierarchical Bayesian
language model based on Pitman-Yor processes" (2006). Each context word has a *restaurant*, whose
*customers* are the tokens that follow it, and each distinct bigram is a *dish*. All contexts share
a parent, the root, whose customers are their *tables* and whose base distribution is uniform.
Seating arrangements and strength parameters are drawn by Gibbs sampling (see ``seating``), and
predictive probabilities are averaged over the sweeps after burn-in.

The model covers every word and bigram in the corpus, and none of it is broadcast. Dishes are
hash-partitioned by context and word into *pair shards*, so a frequent word's restaurant is spread
across all of them. Restaurant totals and the root's dishes are stored in *word shards*. Each sweep
is one exchange between the two, in which all restaurants use the previous sweep's root state.

Most dishes have at most one customer, and therefore only one possible seating. They are counted
once and excluded from the sweeps, which process only *shared* dishes (two or more customers).
Probabilities for all dishes are computed at the end, from the seatings of the sampled sweeps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tapeline.llm import seating
from tapeline.llm.arrays import sizes_to_offsets, distinct, mix64, segment_sums, totals
from tapeline.llm.parcels import (
    BLOCK_BYTES,
    PARCELS,
    DocumentBlocks,
    receive_responses,
    build_records,
    process_shards,
    receive_records,
    send,
    assign_shards,
)
from tapeline.llm.scratch import ScratchStore, releasing_shuffles
from tapeline.llm.texts import TextBatch
from tapeline.reporting import log_metrics
from tapeline.workspace import materialize

END_HASH = 0
ADDED_COUNT = 0.1

WORD = np.dtype([("hash", "u8"), ("count", "u4")])
ENTRY = np.dtype([("id", "i8"), ("count", "i8")])
PAIR = np.dtype([("context", "i8"), ("word", "i8"), ("customers", "u4")])
# Each token's index into its block's bigrams, and per-document statistics known before sampling.
TOKEN = np.dtype("u4")
TEXT = np.dtype(
    [("doc_id", "i8"), ("has_id", "?"), ("held_out", "?")]
    + [("n_tokens", "i8"), ("n_known", "i8"), ("log_counts", "f8")]
)
# One pair shard's partial counts for a word: its restaurant's totals, and the tables serving it.
TALLY = np.dtype(
    [("word", "i8"), ("customers", "i8"), ("tables", "i8"), ("served", "i8")]
)
# Per-word values that a pair shard needs for resampling (OFFER) and prediction (STANDING).
OFFER = np.dtype([("openness", "f4"), ("in_root", "f4")])
STANDING = np.dtype([("customers", "i8"), ("tables", "i8"), ("in_root", "f4")])
COUNT = np.dtype("i8")
PROBABILITY = np.dtype("f4")
CENSUS = "tokens long, words long, root_customers long, root_tables long, evidence array<double>"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    discount: float = 0.7,
    burn_in: int = 4,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = 2 * BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    Each text is tokenised into words, with A-Z lower-cased, plus one end token. Each output row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and
    the text's log10 probability: ``base_score`` under a unigram model with add-0.1 smoothing, and
    ``score`` under this model, with its ``perplexity``. All out-of-vocabulary words are treated as
    a single unknown word.

    A null or blank text is just the end token, and long texts are not truncated. A null ``held_out``
    is treated as false. Duplicate rows are each trained on and scored, regardless of id. With no
    training data, every token is unknown and both scores are 0. Empty input gives empty output, and
    other columns are ignored.
    """
    if not 0 < discount < 1 or burn_in < 0 or samples < 1:
        raise ValueError(
            "the discount must lie between 0 and 1, and there must be a sample"
        )
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts_df = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        is_held_out.alias("held_out"),
    )
    with ScratchStore(docs.sparkSession) as scratch:
        blocks = DocumentBlocks.store(texts_df, scratch, block_bytes)
        word_shards = blocks.shards(8 * block_bytes)
        pair_shards = blocks.shards(2 * block_bytes)
        model = _PitmanYorModel(
            discount, burn_in, samples, seed, word_shards, pair_shards
        )
        vocab_df = scratch.store(
            blocks.exchange(blocks.ask(model.send_words), model.number_words)
        )
        corpus_df = scratch.store(blocks.resume(vocab_df, model.send_pairs))
        scratch.free(blocks.table, vocab_df)
        with ScratchStore(docs.sparkSession) as train_scratch:
            predictions_df, sweep = _train(
                model,
                blocks,
                blocks.route(_outgoing_messages(corpus_df)),
                train_scratch,
            )
            probabilities_df = scratch.store(blocks.route(predictions_df))
        scores_df = materialize(
            _resume(corpus_df, probabilities_df, _score_block, SCORES)
        )
    log_normalizer = np.log10(sweep.tokens + ADDED_COUNT * (sweep.words + 1))
    return scores_df.select(
        *scores_df.columns[:4],
        lit(sweep.tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * float(log_normalizer)).alias(
            "base_score"
        ),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _train(
    model: _PitmanYorModel,
    blocks: DocumentBlocks,
    pairs: DataFrame,
    scratch: ScratchStore,
) -> tuple[DataFrame, _SweepParams]:
    """Run Gibbs sampling. Return the bigram probability messages and the last sweep's parameters."""
    state_df = initial_state_df = scratch.store(
        process_shards(pairs, model.open_restaurants)
    )
    fixed_counts_df = _outgoing_messages(initial_state_df).filter(col("sender") < 0)
    fixed_totals_df = scratch.store(
        process_shards(blocks.route(fixed_counts_df), _sum_fixed_counts)
    )

    sweep = None
    sampled_sweeps = []
    messages_by_tag = {"pairs": pairs}
    for iteration in range(model.burn_in + model.samples):
        shared_counts_df = _outgoing_messages(state_df).filter(col("sender") >= 0)
        counts_df = shared_counts_df.union(fixed_totals_df)
        with releasing_shuffles(scratch.spark):
            shard_stats_df = process_shards(
                blocks.route(counts_df), partial(model.take_census, sweep), CENSUS
            )
            prev_sweep, sweep = sweep, model.plan_sweep(iteration, shard_stats_df)
        if iteration >= model.burn_in:
            sampled_sweeps.append(sweep)
            get_word_stats = partial(model.describe_words, prev_sweep, sweep)
            messages_by_tag[f"standings {iteration}"] = blocks.exchange(
                shared_counts_df.union(fixed_counts_df), get_word_stats
            )
            messages_by_tag[f"tables {iteration}"] = _table_count_messages(state_df)
        if len(sampled_sweeps) < model.samples:
            word_params_df = blocks.exchange(
                counts_df, partial(model.make_offers, prev_sweep, sweep)
            )
            next_state_df = scratch.store(
                _resume(state_df, word_params_df, partial(model.reseat, sweep))
            )
            if state_df is not initial_state_df and not sampled_sweeps:
                scratch.free(state_df)
            state_df = next_state_df
    return (
        process_shards(
            _union_with_tags(messages_by_tag), partial(model.predict, sampled_sweeps)
        ),
        sweep,
    )


def _outgoing_messages(parcels: DataFrame) -> DataFrame:
    return parcels.filter(col("receiver") >= 0)


def _table_count_messages(state_df: DataFrame) -> DataFrame:
    """Return each shard's ``tables`` (its first state array) as messages addressed to itself."""
    return state_df.filter(col("receiver") == ~0).withColumn("receiver", col("sender"))


def _union_with_tags(mail: dict[str, DataFrame]) -> DataFrame:
    """Union message DataFrames, tagging each so that ``_filter_by_tag`` can separate them."""
    tagged_dfs = (df.withColumn("subject", lit(tag)) for tag, df in mail.items())
    return reduce(DataFrame.union, tagged_dfs)


def _filter_by_tag(mail: pa.Table, tag: str) -> pa.Table:
    return mail.filter(pc.equal(mail["subject"], tag))


def _pack_state(sender: int, *arrays: np.ndarray) -> pa.Table:
    """Save a shard's or block's arrays for a later step, as messages with negative receiver ids."""
    receivers = (np.full(len(array), ~i, np.int8) for i, array in enumerate(arrays))
    return pa.concat_tables(send(sender, *args) for args in zip(receivers, arrays))


def _unpack_state(parcels: pa.Table, *dtypes: np.dtype) -> list[np.ndarray]:
    array_messages = (
        parcels.filter(pc.equal(parcels["receiver"], ~i)) for i in range(len(dtypes))
    )
    return [receive_records(*args)[1] for args in zip(array_messages, dtypes)]


def _resume(
    parcels: DataFrame, mail: DataFrame, step: Callable, schema: str = PARCELS
) -> DataFrame:
    """Cogroup saved state with incoming messages and apply ``step(sender, state, messages)``."""
    state_by_sender = parcels.filter(col("receiver") < 0).groupBy("sender")
    cogrouped = state_by_sender.cogroup(mail.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda key, state, messages: step(key[0].as_py(), state, messages), schema
    )


def _sum_counts(mail: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each count record's sender and word index, and the counts summed per word."""
    senders, counts = receive_records(mail, TALLY)
    words, word_idx = distinct(counts["word"])
    sums = build_records(
        TALLY, words, *(totals(word_idx, counts[name]) for name in TALLY.names[1:])
    )
    return senders, word_idx, sums


def _sum_fixed_counts(shard: int, mail: pa.Table) -> pa.Table:
    sums = _sum_counts(mail)[2]
    return send(~shard, np.full(len(sums), shard), sums)


def _score_block(block: int, kept: pa.Table, mail: pa.Table) -> pa.Table:
    pair_idx, doc_stats = _unpack_state(kept, TOKEN, TEXT)
    log_probs = np.log10(receive_records(mail, PROBABILITY)[1], dtype=float)
    return pa.table(
        {
            "doc_id": pa.array(doc_stats["doc_id"].copy(), mask=~doc_stats["has_id"]),
            **{name: doc_stats[name].copy() for name in TEXT.names[2:]},
            "score": segment_sums(
                log_probs[pair_idx], sizes_to_offsets(doc_stats["n_tokens"]), float
            ),
        }
    )


@dataclass
class _SweepParams:
    """Global counts and parameters used by all shards in one Gibbs sweep."""

    number: int
    tokens: int
    words: int
    root_customers: int
    root_tables: int
    strength: float
    root_strength: float
    root_openness: float


class _BlockTokens:
    """A block's tokens, dictionary-encoded as an ``index`` into its distinct ``hashes``."""

    def __init__(self, documents: pa.Table):
        texts = TextBatch(pc.ascii_lower(documents["text"]))
        words = texts.words()
        token_hashes = np.insert(
            texts.hashes(words.starts, words.ends), words.bounds[1:], END_HASH
        )
        self.hashes, self.index = distinct(token_hashes)
        self.bounds = sizes_to_offsets(words.counts + 1)
        self.is_learnt = np.repeat(~documents["held_out"].to_numpy(), words.counts + 1)


@dataclass
class _Dishes:
    """A pair shard's dishes (distinct bigrams). ``context`` and ``word`` index into ``words``."""

    tables: np.ndarray
    customers: np.ndarray
    words: np.ndarray
    context: np.ndarray
    word: np.ndarray

    @classmethod
    def of_pairs(cls, pairs: np.ndarray) -> tuple[_Dishes, np.ndarray]:
        """Return the dishes and each pair's dish index. Shared dishes start with zero tables."""
        words, word_idx = distinct(np.concatenate([pairs["context"], pairs["word"]]))
        keys, dish_idx = distinct(
            word_idx[: len(pairs)] * len(words) + word_idx[len(pairs) :]
        )
        customers = totals(dish_idx, pairs["customers"])
        tables = (customers == 1).astype(COUNT)
        return cls(tables, customers, words, *np.divmod(keys, len(words))), dish_idx

    @property
    def is_shared(self) -> np.ndarray:
        return self.customers > 1

    def shared(self) -> _Dishes:
        """Return the shared dishes in their original order, dropping unreferenced words."""
        mask = self.is_shared
        used_words, word_idx = distinct(
            np.concatenate([self.context[mask], self.word[mask]])
        )
        return _Dishes(
            self.tables[mask],
            self.customers[mask],
            self.words[used_words],
            *np.split(word_idx, 2),
        )

    def tallies(self, with_customers: bool) -> np.ndarray:
        num_words = len(self.words)
        return build_records(
            TALLY,
            self.words,
            totals(self.context, self.customers, num_words) if with_customers else 0,
            totals(self.context, self.tables, num_words),
            totals(self.word, self.tables, num_words),
        )

    def pack(self, shard: int) -> pa.Table:
        return _pack_state(shard, *vars(self).values())

    @classmethod
    def unpack(cls, kept: pa.Table) -> _Dishes:
        return cls(*_unpack_state(kept, *[COUNT] * len(fields(cls))))


@dataclass
class _PitmanYorModel:
    """Model configuration, with the training and scoring steps in execution order."""

    discount: float
    burn_in: int
    samples: int
    seed: int
    word_shards: int
    pair_shards: int

    def _random(self, step: str, *place: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so that task retries draw the same values."""
        return np.random.default_rng([self.seed, *place, *step.encode()])

    def send_words(self, block: int, documents: pa.Table) -> pa.Table:
        tokens = _BlockTokens(documents)
        records = build_records(
            WORD, tokens.hashes, totals(tokens.index, tokens.is_learnt)
        )
        return send(block, assign_shards(tokens.hashes, self.word_shards), records)

    def number_words(self, shard: int, mail: pa.Table) -> pa.Table:
        """Count words and assign ids by descending frequency, which improves compression."""
        block_ids, records = receive_records(mail, WORD)
        word_idx = distinct(records["hash"])[1]
        counts = totals(word_idx, records["count"])
        word_ids = (
            np.argsort(np.argsort(-counts, kind="stable")) * self.word_shards + shard
        )
        return send(
            shard, block_ids, build_records(ENTRY, word_ids[word_idx], counts[word_idx])
        )

    def send_pairs(self, block: int, documents: pa.Table, mail: pa.Table) -> pa.Table:
        """Send the block's distinct bigrams, and save the state needed to score its documents."""
        tokens = _BlockTokens(documents)
        vocab = receive_responses(
            mail, ENTRY, assign_shards(tokens.hashes, self.word_shards)
        )
        word_ids, word_idx = distinct(vocab["id"])
        words = word_idx[tokens.index]
        # Every text ends with the end token, so it is also the context of every first word.
        keys, pair_idx = distinct(np.roll(words, 1) * len(word_ids) + words)
        context, word = (word_ids[idx] for idx in np.divmod(keys, len(word_ids)))
        shard_ids = assign_shards(
            mix64(mix64(context + 1) + word.view(np.uint64)), self.pair_shards
        )
        response_idx = np.empty(len(keys), TOKEN)
        response_idx[np.argsort(shard_ids, kind="stable")] = np.arange(len(keys))

        counts = vocab["count"]
        doc_ids = documents["doc_id"]
        doc_stats = build_records(
            TEXT,
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(),
            documents["held_out"].to_numpy(),
            np.diff(tokens.bounds),
            segment_sums((counts > 0)[tokens.index], tokens.bounds),
            segment_sums(
                np.log10(counts + ADDED_COUNT)[tokens.index], tokens.bounds, float
            ),
        )
        outgoing = send(
            block,
            shard_ids,
            build_records(PAIR, context, word, totals(pair_idx, tokens.is_learnt)),
        )
        return pa.concat_tables(
            [_pack_state(block, response_idx[pair_idx], doc_stats), outgoing]
        )

    def open_restaurants(self, shard: int, mail: pa.Table) -> pa.Table:
        """Initialise the seating, with table counts that scale with customers as under the prior.

        Customer counts, and the table counts of non-shared dishes, never change between sweeps.
        These *fixed* counts are sent only once, with the negative sender id ``~shard``.
        """
        dishes = _Dishes.of_pairs(receive_records(mail, PAIR)[1])[0]
        fixed_counts = send(
            ~shard, dishes.words % self.word_shards, dishes.tallies(with_customers=True)
        )
        shared = dishes.shared()
        shared.tables[:] = np.ceil(shared.customers**self.discount)
        return pa.concat_tables([fixed_counts, self._publish(shard, shared)])

    def _publish(self, shard: int, shared: _Dishes) -> pa.Table:
        outgoing = send(
            shard, shared.words % self.word_shards, shared.tallies(with_customers=False)
        )
        return pa.concat_tables([shared.pack(shard), outgoing])

    def _seat_root(
        self, prev_sweep: _SweepParams | None, shard: int, mail: pa.Table
    ) -> tuple:
        """Return the results of ``_sum_counts`` plus each word's sampled root table count."""
        senders, word_idx, sums = _sum_counts(mail)
        if prev_sweep is None:
            return senders, word_idx, sums, np.minimum(sums["served"], 1)
        new_table_weight = np.full(
            len(sums), prev_sweep.root_openness / (prev_sweep.words + 1)
        )
        rng = self._random("root", prev_sweep.number, shard)
        return (
            senders,
            word_idx,
            sums,
            seating.sample_table_counts(
                sums["served"], new_table_weight, self.discount, rng
            ),
        )

    def take_census(
        self, prev_sweep: _SweepParams | None, shard: int, mail: pa.Table
    ) -> pa.Table:
        _, _, sums, root_tables = self._seat_root(prev_sweep, shard, mail)
        log_likelihood = seating.strength_log_likelihood(
            sums["customers"], sums["tables"], self.discount
        )
        return pa.table(
            {
                "tokens": [sums["customers"].sum()],
                "words": [np.count_nonzero(sums["served"])],
                "root_customers": [sums["served"].sum()],
                "root_tables": [root_tables.sum()],
                "evidence": [log_likelihood],
            }
        )

    def plan_sweep(self, number: int, shard_stats_df: DataFrame) -> _SweepParams:
        """Aggregate the word shards' statistics and sample the strength parameters."""
        grid_indices = range(len(seating.STRENGTH_GRID))
        # Decimal sums are order-independent, so reruns sample the same strength.
        sum_exprs = [f"sum({name})" for name in shard_stats_df.columns[:4]]
        sum_exprs += [
            f"sum(cast(evidence[{i}] as decimal(30, 4)))" for i in grid_indices
        ]
        stats = [value or 0 for value in shard_stats_df.selectExpr(*sum_exprs).first()]
        tokens, words, customers, tables = stats[:4]
        rng = self._random("strengths", number)
        strength = seating.sample_strength(np.array(stats[4:], float), rng)
        root_log_likelihood = seating.strength_log_likelihood(
            *np.array([[customers], [tables]]), self.discount
        )
        root_strength = seating.sample_strength(root_log_likelihood, rng)
        new_table_factor = seating.sample_new_table_factor(
            tables, root_strength, self.discount, rng
        )
        log_metrics(
            "pitman_yor",
            sweep=number,
            tokens=tokens,
            tables=customers,
            strength=strength,
        )
        return _SweepParams(
            number,
            tokens,
            words,
            customers,
            tables,
            strength,
            root_strength,
            new_table_factor,
        )

    def _ask_root(
        self,
        prev_sweep: _SweepParams | None,
        sweep: _SweepParams,
        shard: int,
        mail: pa.Table,
    ) -> tuple:
        """Return the results of ``_sum_counts`` plus each word's probability under the root."""
        senders, word_idx, sums, root_tables = self._seat_root(prev_sweep, shard, mail)
        root_params = (sweep.root_customers, sweep.root_tables, sweep.root_strength)
        root_probs = self._predictive(
            sums["served"], root_tables, *root_params, 1 / (sweep.words + 1)
        )
        return senders, word_idx, sums, root_probs

    def make_offers(
        self,
        prev_sweep: _SweepParams | None,
        sweep: _SweepParams,
        shard: int,
        mail: pa.Table,
    ) -> pa.Table:
        """Respond to shared-dish counts with each word's new-table factor and root probability."""
        senders, word_idx, sums, root_probs = self._ask_root(
            prev_sweep, sweep, shard, mail
        )
        rng = self._random("openness", sweep.number, shard)
        new_table_factor = seating.sample_new_table_factor(
            sums["tables"], sweep.strength, self.discount, rng
        )
        is_shared = senders >= 0
        return send(
            shard,
            senders[is_shared],
            build_records(OFFER, new_table_factor, root_probs).take(
                word_idx[is_shared]
            ),
        )

    def describe_words(
        self,
        prev_sweep: _SweepParams | None,
        sweep: _SweepParams,
        shard: int,
        mail: pa.Table,
    ) -> pa.Table:
        """Send word statistics in response to the fixed counts, which cover all a shard's words."""
        senders, word_idx, sums, root_probs = self._ask_root(
            prev_sweep, sweep, shard, mail
        )
        word_stats = build_records(
            STANDING, sums["customers"], sums["tables"], root_probs
        )
        is_fixed = senders < 0
        return send(shard, ~senders[is_fixed], word_stats.take(word_idx[is_fixed]))

    def _predictive(
        self, customers, tables, total_customers, total_tables, strength, parent_prob
    ):
        """Return the predictive probability of a dish (word) in a restaurant (context)."""
        backoff_mass = (strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff_mass) / (
            strength + total_customers
        )

    def reseat(
        self, sweep: _SweepParams, shard: int, kept: pa.Table, mail: pa.Table
    ) -> pa.Table:
        """Resample the table counts of the shared dishes."""
        shared = _Dishes.unpack(kept)
        word_params = receive_responses(mail, OFFER, shared.words % self.word_shards)
        new_table_weight = (
            word_params["openness"][shared.context]
            * word_params["in_root"].astype(float)[shared.word]
        )
        rng = self._random("seats", sweep.number, shard)
        shared.tables = seating.sample_table_counts(
            shared.customers, new_table_weight, self.discount, rng
        )
        return self._publish(shard, shared)

    def predict(
        self, sampled_sweeps: list[_SweepParams], shard: int, mail: pa.Table
    ) -> pa.Table:
        """Respond to each bigram with its mean probability over the sampled sweeps."""
        block_ids, pairs = receive_records(_filter_by_tag(mail, "pairs"), PAIR)
        dishes, dish_idx = _Dishes.of_pairs(pairs)
        shard_ids = dishes.words % self.word_shards
        mean_probs = np.zeros(len(dishes.tables), PROBABILITY)
        for sweep in sampled_sweeps:
            _, tables = receive_records(
                _filter_by_tag(mail, f"tables {sweep.number}"), COUNT
            )
            dishes.tables[dishes.is_shared] = tables
            word_stats = receive_responses(
                _filter_by_tag(mail, f"standings {sweep.number}"), STANDING, shard_ids
            )
            context_totals = (
                word_stats[name][dishes.context] for name in ("customers", "tables")
            )
            root_probs = word_stats["in_root"].astype(float)[dishes.word]
            seating_args = (
                dishes.customers,
                dishes.tables,
                *context_totals,
                sweep.strength,
            )
            mean_probs += self._predictive(*seating_args, root_probs) / self.samples
        return send(shard, block_ids, mean_probs[dish_idx])
