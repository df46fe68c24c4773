"""Frame and message ingest: decoding, subscriptions, classification, normalisation.

Frames are JSON texts landed from exchange connections.  Every rule is a
column expression over one decoded map, so classification is a single
narrow pass over the frames; the only join is with the per-feed subscription
list, which the planner broadcasts where its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions.jsoncols import (IS_OBJECT, JsonField, with_json_fields, with_number_tokens,
                                         with_parsed_numbers)
from tickbook.functions.numbers import trimmed
from tickbook.functions.timecols import epoch_ms_to_timestamp, yyyymm_of

DEFAULT_SUBSCRIPTION = "btcusdt"

ACCEPTED, REJECTED, IGNORED = "accepted", "rejected", "ignored"
BAD_JSON, MISSING_FIELD, BAD_NUMBER = "bad_json", "missing_field", "bad_number"
UNSUBSCRIBED = "unsubscribed"


# --- decoding -----------------------------------------------------------------

def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode each frame's text into the five fields the trade jobs read.

    Returns ``frame_id, is_object, e, s, p, q, T``: the raw JSON text of the
    values under exactly those keys (strings unquoted, numbers as written),
    NULL when absent, JSON null, or when the text is not a JSON object.
    """
    keys = ("e", "s", "p", "q", "T")
    out = with_json_fields(frames.select("frame_id", "value"), "value", keys)
    out = with_number_tokens(out, "value", keys)
    fields = {k: JsonField(k) for k in keys}
    return out.select("frame_id", F.col(IS_OBJECT).alias("is_object"),
                      *[fields[k].json_text.alias(k) for k in keys])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode topic messages into typed trades, keeping the message position.

    ``decoded`` is true when the value is a JSON object.  ``symbol`` must be a
    string, ``price`` and ``quantity`` numbers (NaN kept), ``trade_time`` an
    integer of epoch milliseconds; otherwise the field is NULL.
    """
    keys = ("symbol", "price", "quantity", "trade_time")
    m = with_json_fields(messages, "value", keys)
    sym, price, qty, ts = (JsonField(k) for k in keys)
    return m.select("message_id", "topic_partition", "partition_offset",
                    F.col(IS_OBJECT).alias("decoded"),
                    sym.string.alias("symbol"), price.double.alias("price"),
                    qty.double.alias("quantity"),
                    epoch_ms_to_timestamp(ts.long).alias("trade_time"))


def encode_messages(trades: DataFrame) -> DataFrame:
    """Render trades as topic messages: JSON with symbol, price, quantity and
    trade_time in epoch milliseconds (given as such or as TIMESTAMP).  NaN is written as the JSON token NaN,
    which the decoder reads back as NaN."""
    at = F.col("trade_time")
    millis = at if trades.schema["trade_time"].dataType.typeName() == "long" else F.unix_millis(at)
    body = F.struct(F.col("symbol"), F.col("price"), F.col("quantity"), millis.alias("trade_time"))
    text = F.to_json(body, {"ignoreNullFields": "false"})
    # The JSON writer quotes non-finite numbers; write them as bare tokens so
    # that they decode as numbers again.
    bare = F.regexp_replace(text, r'"(price|quantity)":"(NaN|Infinity|-Infinity)"', "\"$1\":$2")
    return trades.select(bare.alias("value"))


# --- subscriptions ------------------------------------------------------------

def subscription_entries(symbols: Column, trim: Column | bool) -> Column:
    """Lower-cased entries of a comma-separated symbol list, empty ones dropped.

    ``trim`` (a boolean or a boolean column) strips surrounding white space first;
    without it an entry with blanks stays as it is and matches no symbol.  A
    NULL or empty list falls back to the default subscription.
    """
    trim_col = trim if isinstance(trim, Column) else F.lit(bool(trim))
    parts = F.transform(F.split(F.coalesce(symbols, F.lit("")), ","),
                        lambda x: F.lower(F.when(trim_col, trimmed(x)).otherwise(x)))
    entries = F.array_distinct(F.filter(parts, lambda x: x != ""))
    return F.when(F.size(entries) > 0, entries).otherwise(F.array(F.lit(DEFAULT_SUBSCRIPTION)))


def feed_symbols(feeds: DataFrame, trim: str = "topic") -> DataFrame:
    """One row per feed and distinct subscribed symbol: ``feed_id, symbol``.

    ``trim="topic"`` trims entries only for feeds of the topic variant (the
    direct variant keeps blanks); ``"all"`` trims every feed's entries.
    """
    if trim == "topic":
        trim_col = F.col("variant") == "topic"
    elif trim == "all":
        trim_col = F.lit(True)
    else:
        raise ValueError("trim must be 'topic' or 'all'")
    return feeds.select("feed_id", F.explode(subscription_entries(F.col("symbols"), trim_col)).alias("symbol"))


def with_subscription_flag(frames: DataFrame, subs: DataFrame, symbol_col: Column) -> DataFrame:
    """Add ``_subscribed``: the lower-cased symbol is in the frame's feed subscription."""
    keyed = frames.withColumn("_sub_key", F.lower(symbol_col))
    s = subs.select(F.col("feed_id").alias("_sub_feed"), F.col("symbol").alias("_sub_key"),
                    F.lit(True).alias("_subscribed"))
    joined = keyed.join(s, (keyed["feed_id"] == s["_sub_feed"]) & (keyed["_sub_key"] == s["_sub_key"]), "left")
    return joined.drop(s["_sub_key"]).drop("_sub_feed", "_sub_key") \
        .withColumn("_subscribed", F.coalesce(F.col("_subscribed"), F.lit(False)))


# --- classification -----------------------------------------------------------

_FRAME_KEYS = ("e", "s", "p", "q", "T")


class _FrameFields:
    def __init__(self):
        self.is_object = F.col(IS_OBJECT)
        self.e, self.s, self.p, self.q, self.T = (JsonField(k) for k in _FRAME_KEYS)

    @property
    def is_trade(self) -> Column:
        return self.e.is_string & (self.e.string == "trade")

    @property
    def symbol_text(self) -> Column:
        """``s`` as text: the string, or the JSON text of another value type."""
        return F.when(self.s.is_string, self.s.string).otherwise(F.to_json(self.s.value))


def _decoded(frames: DataFrame) -> DataFrame:
    return with_json_fields(frames, "value", _FRAME_KEYS)


def classify(frames: DataFrame, feeds: DataFrame, variant: str | None = None,
             trim: str = "all", exact: bool = False) -> DataFrame:
    """Give every frame its ingest outcome.

    Returns the frame's ``frame_id, feed_id, received_at, value`` with
    ``outcome`` (accepted, rejected, ignored), ``reason`` (bad_json,
    missing_field, bad_number; NULL unless rejected), ``unsubscribed_symbol``
    (the symbol of a trade frame ignored for its subscription) and the
    normalised trade columns of accepted frames.  The first rule that applies decides:

    1. not a JSON object: rejected, bad_json;
    2. ``e`` absent or not the string 'trade': ignored;
    3. ``s`` present and its lower case not subscribed by the feed: ignored;
    4. any of ``s, p, q, T`` absent or null: rejected, missing_field;
    5. ``p`` or ``q`` not a finite number, or ``T`` not a JSON integer:
       rejected, bad_number.  With ``exact`` (the direct variant) ``p`` and
       ``q`` must be JSON strings holding a finite decimal number; otherwise a
       JSON number or text parsing as one (surrounding blanks allowed) passes;
    6. accepted.

    ``variant`` keeps only the frames of feeds of that variant.  ``trim``
    chooses how subscription entries are cleaned (see :func:`feed_symbols`).
    """
    if variant is not None:
        frames = _semi_by_feed(frames, feeds.where(F.col("variant") == variant).select("feed_id"))
    f = _FrameFields()
    d = with_parsed_numbers(_decoded(frames), ("p", "q"), exact=exact)
    d = with_subscription_flag(d, feed_symbols(feeds, trim), f.symbol_text)
    missing = ~(f.s.present & f.p.present & f.q.present & f.T.present)
    bad_number = ~(f.p.parsed.isNotNull() & f.q.parsed.isNotNull() & f.T.is_integer)
    outcome = (F.when(~f.is_object, F.struct(F.lit(REJECTED).alias("o"), F.lit(BAD_JSON).alias("r")))
               .when(~f.is_trade, F.struct(F.lit(IGNORED).alias("o"), F.lit(None).cast("string").alias("r")))
               .when(f.s.present & ~F.col("_subscribed"),
                     F.struct(F.lit(IGNORED).alias("o"), F.lit(UNSUBSCRIBED).alias("r")))
               .when(missing, F.struct(F.lit(REJECTED).alias("o"), F.lit(MISSING_FIELD).alias("r")))
               .when(bad_number, F.struct(F.lit(REJECTED).alias("o"), F.lit(BAD_NUMBER).alias("r")))
               .otherwise(F.struct(F.lit(ACCEPTED).alias("o"), F.lit(None).cast("string").alias("r"))))
    accepted = F.col("_c.o") == ACCEPTED
    if exact:
        price, qty = f.p.string, f.q.string
    else:
        price, qty = f.p.parsed, f.q.parsed
    carried = [c for c in ("frame_id", "feed_id", "received_at", "value") if c in frames.columns]
    out = d.withColumn("_c", outcome).select(
        *carried,
        F.col("_c.o").alias("outcome"),
        F.when(F.col("_c.o") == REJECTED, F.col("_c.r")).alias("reason"),
        F.when(F.col("_c.r") == UNSUBSCRIBED, f.symbol_text).alias("unsubscribed_symbol"),
        F.when(accepted, f.s.string).alias("symbol"),
        F.when(accepted, price).alias("price"),
        F.when(accepted, qty).alias("quantity"),
        F.when(accepted, f.T.long).alias("trade_time_ms"))
    return out


def _semi_by_feed(frames: DataFrame, feed_ids: DataFrame) -> DataFrame:
    return frames.join(feed_ids, "feed_id", "left_semi")


def trade_frames(frames: DataFrame) -> DataFrame:
    """Frames whose text is a JSON object with ``e`` exactly the string 'trade'."""
    f = _FrameFields()
    return _decoded(frames).where(f.is_trade).select("frame_id", "value")


def subscribed_trade_frames(frames: DataFrame, feeds: DataFrame) -> DataFrame:
    """Trade frames whose string ``s``, lower-cased (not trimmed), is in the
    feed's subscription.  Returns ``frame_id, feed_id, symbol`` (``s`` verbatim)."""
    f = _FrameFields()
    d = _decoded(frames).where(f.is_trade & f.s.is_string)
    d = with_subscription_flag(d, feed_symbols(feeds, "topic"), f.s.string)
    return d.where("_subscribed").select("frame_id", "feed_id", f.s.string.alias("symbol"))


def normalize_trades(classified: DataFrame) -> DataFrame:
    """Accepted frames as trades: ``frame_id, symbol, price, quantity, trade_time`` (epoch ms)."""
    return classified.where(F.col("outcome") == ACCEPTED).select(
        "frame_id", "symbol", F.col("price").cast("double"), F.col("quantity").cast("double"),
        F.col("trade_time_ms").alias("trade_time"))


def normalize_trades_exact(frames: DataFrame) -> DataFrame:
    """Trade frames of any feed with string ``s``, decimal-text ``p`` and ``q``
    and an integer ``T``, keeping the price and quantity text verbatim."""
    f = _FrameFields()
    d = with_parsed_numbers(_decoded(frames), ("p", "q"), exact=True)
    ok = (f.is_trade & f.s.is_string & f.p.parsed.isNotNull() & f.q.parsed.isNotNull() & f.T.is_integer)
    ts = epoch_ms_to_timestamp(f.T.long)
    return d.where(ok).select("frame_id", f.s.string.alias("symbol"), f.p.string.alias("price"),
                              f.q.string.alias("quantity"), ts.alias("trade_time"))


def exact_mart_rows(classified: DataFrame) -> DataFrame:
    """Accepted frames of an exact classification as exact-mart rows with ``yyyymm``.

    A time that no TIMESTAMP can hold leaves both null; the trade is kept."""
    ts = epoch_ms_to_timestamp(F.col("trade_time_ms"))
    return classified.where(F.col("outcome") == ACCEPTED).select(
        "frame_id", "symbol", "price", "quantity", ts.alias("trade_time"), yyyymm_of(ts).alias("yyyymm"))


def rejects(classified: DataFrame) -> DataFrame:
    """Rejected frames with their text exactly as landed and the reason."""
    return classified.where(F.col("outcome") == REJECTED).select("frame_id", "value", "reason")


def unsubscribed_symbols(classified: DataFrame) -> DataFrame:
    """Per feed and symbol as sent: trade frames ignored because the feed does
    not subscribe to the symbol, with the first and last landing time."""
    return (classified.where(F.col("unsubscribed_symbol").isNotNull())
            .groupBy("feed_id", F.col("unsubscribed_symbol").alias("symbol"))
            .agg(F.count(F.lit(1)).alias("frames"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Per feed: total frames and how many were accepted, rejected and ignored."""
    o = F.col("outcome")
    return classified.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(o == ACCEPTED).cast("bigint").alias("accepted"),
        F.count_if(o == REJECTED).cast("bigint").alias("rejected"),
        F.count_if(o == IGNORED).cast("bigint").alias("ignored"))
