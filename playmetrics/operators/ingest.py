"""Raw feeds to canonical rows: tagged pipe logs, prefixed JSON logs, SDK JSON, gateway TSV and CCU feeds.

Each feed is parsed with column expressions over the whole set of landed lines at once (every game and day), so
there is no per-row Python. Lines that do not parse are dropped, never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics import schemas
from playmetrics.functions import parse as P
from playmetrics.functions.lookups import lookup_join
from playmetrics.sources import feeds



def f(i: int):
    """Zero-based field ``i`` of the split line held in column ``f``."""
    return P.field(F.col("f"), i)

# ---------------------------------------------------------------------------------------------- tagged pipe log


def tagged_fields(raw: DataFrame) -> DataFrame:
    """Tagged-feed lines with their '|' fields as ``f`` and the tag as ``tag``."""
    t = feeds.game_feed(raw, "tagged")
    return t.withColumn("f", P.fields(F.col("line"), r"\|")).withColumn("tag", P.field(F.col("f"), 0))


def tagged_activity(raw: DataFrame) -> DataFrame:
    """LOGIN and LOGOUT lines (26+ fields, parseable time) as activity rows; repeats kept."""
    t = tagged_fields(raw)
    ts = P.to_ntz(f(2))
    ok = F.col("tag").isin("LOGIN", "LOGOUT") & (F.size("f") >= 26) & ts.isNotNull()
    return t.where(ok).select(
        "game_code", ts.alias("log_date"), f(3).alias("sid"), f(4).alias("id"), f(5).alias("rid"),
        f(6).alias("role_name"), P.as_int(f(7)).alias("level"), f(12).alias("did"), f(13).alias("os"),
        F.lower(F.col("tag")).alias("action"),
        F.when(F.col("tag") == "LOGOUT", P.as_long(f(14))).otherwise(F.lit(0).cast("long")).alias("online_time"))


def tagged_drop_report(raw: DataFrame) -> DataFrame:
    """Per game and folder day: tagged lines read, kept as activity or charges, and dropped."""
    t = tagged_fields(raw)
    ts = P.to_ntz(f(2))
    act = F.col("tag").isin("LOGIN", "LOGOUT") & (F.size("f") >= 26) & ts.isNotNull()
    chg = (F.col("tag") == "CHARGE") & (F.size("f") >= 11) & ts.isNotNull() & f(9).try_cast("decimal(38,10)").isNotNull()
    return (t.groupBy("game_code", "folder_day")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(act).alias("activity"),
                 F.count_if(chg).alias("charges"), F.count_if(~(act | chg)).alias("dropped")))


def tagged_charge_lines(raw: DataFrame) -> DataFrame:
    """CHARGE lines with at least 11 fields (no further validation)."""
    t = tagged_fields(raw)
    return t.where((F.col("tag") == "CHARGE") & (F.size("f") >= 11))


def tagged_charges(raw: DataFrame) -> DataFrame:
    """CHARGE lines with a parseable time and a decimal amount, as payments in currency units (amount x 100)."""
    t = tagged_charge_lines(raw)
    ts = P.to_ntz(f(2))
    amount = f(9).try_cast("decimal(38,10)")
    gross = (amount * F.lit(100)).cast("double")
    return t.where(ts.isNotNull() & amount.isNotNull()).select(
        "game_code", ts.alias("log_date"), f(3).alias("sid"), f(4).alias("id"), f(5).alias("rid"),
        f(6).alias("role_name"), P.as_int(f(7)).alias("level"), f(8).alias("trans_id"), gross.alias("gross_amt"),
        gross.alias("net_amt"), f(10).alias("item_id"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared columns, drop undeclared ones and default absent ones ('' for strings, 0 for numbers).

    Nulls in present columns stay null. Run enrichment first: it only fills columns the feed lacks.
    """
    present = set(df.columns)
    cols = []
    for fld in schema.fields:
        if fld.name in present:
            cols.append(F.col(fld.name).try_cast(fld.dataType).alias(fld.name)
                        if df.schema[fld.name].dataType != fld.dataType else F.col(fld.name))
        elif isinstance(fld.dataType, T.StringType):
            cols.append(F.lit("").alias(fld.name))
        elif isinstance(fld.dataType, (T.DateType, T.TimestampNTZType, T.TimestampType)):
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
        else:
            cols.append(F.lit(0).cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


PAYMENT_NO_DS = T.StructType([f for f in schemas.PAYMENT.fields if f.name != "ds"])


def price_from_catalog(charges: DataFrame, prices: DataFrame, usd_rate: float = 23000.0) -> DataFrame:
    """Gross from the item price list: USD prices x ``usd_rate``, others as listed; unknown items 0."""
    p = (prices.groupBy("game_code", "item_id").agg(F.max(F.struct("price", "currency")).alias("_p"))
         .select(F.col("game_code").alias("_g"), F.col("item_id").alias("_i"),
                 (F.col("_p.price") * F.when(F.col("_p.currency") == "USD", F.lit(usd_rate)).otherwise(F.lit(1.0)))
                 .alias("_price")))
    j = lookup_join(charges, p, (F.col("game_code") == F.col("_g")) & (F.col("item_id") == F.col("_i")), "left")
    return j.withColumn("price_gross", F.coalesce(F.col("_price"), F.lit(0.0))).drop("_g", "_i", "_price")


def sessions_to_activity(sessions: DataFrame) -> DataFrame:
    """Session rows ``(game_code, id, login, logout, online_time)`` to one activity row per day touched by the
    login or the logout; the row's time is the login when it falls on that day, else the logout."""
    days = F.array_distinct(F.array(F.to_date("login"), F.to_date("logout")))
    s = sessions.select("game_code", "id", "login", "logout", "online_time", F.explode(days).alias("day"))
    return s.select("game_code", "id", "day",
                    F.when(F.to_date("login") == F.col("day"), F.col("login")).otherwise(F.col("logout"))
                    .alias("log_date"), "online_time")


def tagged_sessions(raw: DataFrame) -> DataFrame:
    """LOGOUT lines read as sessions: logout at field 2, login that many seconds (field 14) earlier."""
    t = tagged_fields(raw)
    secs = P.as_long(f(14))
    logout = P.to_ntz(f(2))
    t = t.where((F.col("tag") == "LOGOUT") & (F.size("f") >= 26) & secs.isNotNull() & logout.isNotNull())
    return t.select("game_code", f(4).alias("id"), F.timestamp_add("SECOND", -secs, logout).alias("login"),
                    logout.alias("logout"), secs.alias("online_time"))

# ---------------------------------------------------------------------------------------------- prefixed JSON log


PREFIXED_JSON = T.StructType([T.StructField(n, T.StringType()) for n in ("server", "user", "os_name", "cash", "level")])


def prefixed_records(raw: DataFrame) -> DataFrame:
    """``[time] ... tag,{json}`` lines with tag login or recharge and a JSON object."""
    t = feeds.game_feed(raw, "prefixed")
    pos = F.instr(F.col("line"), ",{")
    head = F.expr("substring(line, 1, instr(line, ',{') - 1)")
    tag = F.regexp_extract(head, r"(\S+)$", 1)
    body = F.expr("substring(line, instr(line, ',{') + 1)")
    ts = P.to_ntz(F.regexp_extract(F.col("line"), r"^\[([^\]]*)\]", 1))
    j = P.json_object(body, PREFIXED_JSON)
    t = t.select("game_code", ts.alias("log_date"), F.when(pos > 0, tag).alias("record"), j.alias("j"))
    t = t.where(F.col("log_date").isNotNull() & F.col("record").isin("login", "recharge") & P.json_ok(F.col("j")))
    return t.select("game_code", "log_date", "record", F.col("j.server").alias("sid"), F.col("j.user").alias("id"),
                    F.lower(F.col("j.os_name")).alias("os"), P.as_int(F.col("j.level")).alias("level"),
                    F.when(F.col("record") == "recharge", P.as_double(F.col("j.cash"))).alias("amount"))

# ---------------------------------------------------------------------------------------------- SDK JSON

SDK_LOGIN = T.StructType([T.StructField(n, T.StringType()) for n in (
    "userID", "updatetime", "type", "device", "device_id", "device_os", "os", "package_name", "gameID",
    "android_id", "advertising_id", "idfa", "tracker_id")])
SDK_CHARGE = T.StructType([T.StructField(n, T.StringType()) for n in (
    "userID", "updatetime", "transactionID", "pmcID", "pmcNetChargeAmt", "pmcGrossChargeAmt", "gameID",
    "resultCode")])


def sdk_json(raw: DataFrame, kind: str) -> DataFrame:
    """SDK lines of ``kind`` that are JSON objects, parsed with the explicit schema, with ``game_id``."""
    schema = SDK_LOGIN if kind == "sdk_login" else SDK_CHARGE
    s = feeds.sdk_feed(raw, kind).select("path", "folder_day", P.json_object(F.col("line"), schema).alias("j"))
    return s.where(P.json_ok(F.col("j"))).select("path", "folder_day", "j.*", P.as_long(F.col("j.gameID"))
                                                  .alias("game_id")).drop(P.CORRUPT)


def with_game(sdk: DataFrame, games: DataFrame) -> DataFrame:
    """Known SDK games only, with the source time shifted by the game's ``added_time`` into report time."""
    g = games.select(F.col("game_id").alias("_gid"), "game_code", "added_time", "change_rate")
    j = lookup_join(sdk, g, F.col("game_id") == F.col("_gid"), "inner").drop("_gid")
    ts = P.to_ntz(F.col("updatetime"))
    return j.where(ts.isNotNull()).withColumn("log_date", P.add_hours(ts, F.col("added_time")))


def sdk_activity(raw: DataFrame, games: DataFrame) -> DataFrame:
    s = with_game(sdk_json(raw, "sdk_login"), games)
    return s.select("game_code", "log_date", F.col("userID").alias("id"), F.col("userID").alias("rid"),
                    F.lit("login").alias("action"), F.lower("device_os").alias("os"), F.col("os").alias("os_version"),
                    F.col("type").alias("channel"), F.col("device_id").alias("did"), "device", "package_name")


def sdk_payments(raw: DataFrame, games: DataFrame) -> DataFrame:
    """Every parseable SDK charge of a known game, whatever its result code; amounts x the game's rate."""
    s = with_game(sdk_json(raw, "sdk_charge"), games)
    return s.select("game_code", "log_date", F.col("userID").alias("id"), F.col("transactionID").alias("trans_id"),
                    F.col("pmcID").alias("pay_channel"),
                    (P.as_double(F.col("pmcGrossChargeAmt")) * F.col("change_rate")).alias("gross_amt"),
                    (P.as_double(F.col("pmcNetChargeAmt")) * F.col("change_rate")).alias("net_amt"))

# ---------------------------------------------------------------------------------------------- payment gateway


def gateway_fields(raw: DataFrame, apps: DataFrame) -> DataFrame:
    """Successful gateway lines of 34+ tab fields whose app is known, with ``game_code`` and fields ``f``."""
    g = feeds.gateway_feed(raw).withColumn("f", P.fields(F.col("line"), "\t"))
    g = g.where((F.size("f") >= 34) & (P.field(F.col("f"), 26) == "SUCCESSFUL"))
    a = apps.select(F.col("appid").alias("_appid"), F.col("game_code"))
    return lookup_join(g, a, P.as_long(P.field(F.col("f"), 1)) == F.col("_appid"), "inner").drop("_appid")


def gateway_payments(raw: DataFrame, apps: DataFrame) -> DataFrame:
    """One payment per (game, transaction) from successful lines whose transaction id starts with the folder day;
    the kept line has the earliest time (field 23), then the smallest text."""
    g = gateway_fields(raw, apps)
    g = g.where(f(0).startswith(F.date_format("folder_day", "yyyyMMdd")))
    ts = P.to_ntz(f(23))
    pick = F.min(F.struct(ts.isNull().alias("_nt"), ts.alias("log_date"), F.col("line").alias("_line"),
                          f(2).alias("id"), f(5).alias("sid"), P.as_double(f(15)).alias("gross_amt"),
                          P.as_double(f(33)).alias("net_amt")))
    return (g.groupBy("game_code", f(0).alias("trans_id")).agg(pick.alias("_p"))
            .select("game_code", "trans_id", "_p.log_date", "_p.id", "_p.sid", "_p.gross_amt", "_p.net_amt"))


# Positions of the gateway line's fields: those that every archive row has as columns, and the others.
GATEWAY_NAMED = {0: "trans_id", 1: "app_id", 2: "account", 3: "platform", 5: "sid", 6: "request_time", 7: "item_id",
                 8: "item_name", 15: "gross_amt", 16: "channel_net_amt", 23: "log_time", 26: "status",
                 33: "net_amt"}
GATEWAY_EXTRAS = {4: "flow", 9: "item_quantity", 10: "charge_amount", 11: "client_id", 12: "environment",
                  13: "channel_id", 14: "channel_trans_id", 17: "channel_result", 18: "channel_update_time",
                  19: "notify_result", 20: "notify_update_time", 21: "notify_retried", 22: "notify_retries",
                  24: "host_name", 25: "host_time", 27: "step", 28: "step_result",
                  29: "processed", 30: "phase", 31: "errors", 32: "app_trans_id"}


def archive_gateway(raw: DataFrame, apps: DataFrame) -> DataFrame:
    """Successful gateway lines as an archive: fixed named columns plus a map of every other field with a value, by
    its name."""
    g = feeds.gateway_feed(raw).withColumn("f", P.fields(F.col("line"), "\t"))
    g = g.where((F.size("f") >= 34) & (P.field(F.col("f"), 26) == "SUCCESSFUL"))
    fixed = [P.field(F.col("f"), i).alias(n) for i, n in GATEWAY_NAMED.items()]
    extras = F.array(*[F.struct(F.lit(n).alias("name"), F.get("f", F.lit(i)).alias("value"))
                       for i, n in GATEWAY_EXTRAS.items()])
    there = F.filter(extras, lambda e: ~e["value"].isin("-", ""))
    return g.select("folder_day", *fixed, F.map_from_entries(there).alias("extras"))

# ---------------------------------------------------------------------------------------------- CCU feeds


def ccu_documents(docs: DataFrame, offset_hours: int = 7) -> DataFrame:
    """Product -> server arrays to distinct ``(game_code, log_date, sid, ccu)`` samples."""
    g = docs.select(F.explode("group_server").alias("g")).where(F.col("g").isNotNull())
    s = g.select("g.unixtime", "g.product_code", F.explode("g.server_list").alias("s")).where(F.col("s").isNotNull())
    return s.select(F.lower("product_code").alias("game_code"),
                    P.epoch_seconds_ntz(F.col("unixtime"), offset_hours).alias("log_date"),
                    F.col("s.server_id").alias("sid"), P.as_long(F.col("s.online")).alias("ccu")).distinct()


def packed_ccu(raw: DataFrame, offset_hours: int = 7, bucket_seconds: int = 60) -> DataFrame:
    """``epoch<TAB>server<TAB>name:count,...`` lines to samples: valid counts summed, time floored to the bucket
    (a minute by default; 10 s and 5 min are also used)."""
    t = feeds.game_feed(raw, "ccu").withColumn("f", P.fields(F.col("line"), "\t"))
    epoch = P.as_long(P.field(F.col("f"), 0))
    t = t.where((F.size("f") >= 3) & epoch.isNotNull())
    total = F.expr("aggregate(filter(transform(split(f[2], ',', -1), e -> split(e, ':', -1)),"
                   " p -> size(p) = 2 AND try_cast(p[1] AS BIGINT) IS NOT NULL),"
                   " CAST(0 AS BIGINT), (acc, p) -> acc + try_cast(p[1] AS BIGINT))")
    minute = epoch - F.pmod(epoch, F.lit(bucket_seconds))
    return t.select("game_code", P.epoch_seconds_ntz(minute, offset_hours).alias("log_date"),
                    P.field(F.col("f"), 1).alias("sid"), total.alias("ccu"))

# ---------------------------------------------------------------------------------------------- generic feed steps


def parse_positional(lines: DataFrame, sep_regex: str, names: dict[str, int], min_fields: int,
                     strip_quotes: bool = False, compose_id: tuple[str, str] | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """Split each line, keep lines with at least ``min_fields`` fields, and name fields by position.

    ``strip_quotes`` removes surrounding double quotes; ``compose_id`` = (user field, server field) builds the
    account id as ``user + server`` for feeds whose user ids repeat across servers.
    """
    parts = P.fields(F.col("line"), sep_regex)
    t = lines.withColumn("_f", parts).where(F.size("_f") >= min_fields)

    def get(i):
        v = F.get(F.col("_f"), i)
        return F.regexp_replace(v, r'^"|"$', "") if strip_quotes else v
    cols = [get(i).alias(n) for n, i in names.items()]
    out = t.select(*(keep or []), *cols)
    if compose_id:
        out = out.withColumn("id", F.concat_ws("", F.col(compose_id[0]), F.col(compose_id[1])))
    return out


def route_records(lines: DataFrame, sep_regex: str, tag_index: int,
                  layouts: dict[str, tuple[int, dict[str, int]]]) -> DataFrame:
    """One file mixing record types: the tag picks the layout ``(min fields, {name: position})``; every output
    column is filled from the layout of the row's tag (null where that layout lacks it)."""
    t = lines.withColumn("_f", P.fields(F.col("line"), sep_regex))
    tag = F.get(F.col("_f"), tag_index)
    t = t.withColumn("record", tag).where(F.col("record").isin(*layouts))
    ok = None
    for name, (min_fields, _) in layouts.items():
        c = (F.col("record") == name) & (F.size("_f") >= min_fields)
        ok = c if ok is None else ok | c
    t = t.where(ok)
    all_names = sorted({n for _, cols in layouts.values() for n in cols})
    out_cols = []
    for n in all_names:
        expr = None
        for name, (_, cols) in layouts.items():
            if n in cols:
                v = F.get(F.col("_f"), cols[n])
                expr = F.when(F.col("record") == name, v) if expr is None else expr.when(F.col("record") == name, v)
        out_cols.append(expr.alias(n))
    return t.select(*[c for c in lines.columns if c != "line"], "record", *out_cols)


def filter_valid(df: DataFrame, success: tuple[str, list] | None = None, positive: list[str] = (),
                 exclude: dict[str, list] | None = None, exclude_pattern: tuple[str, str] | None = None) -> DataFrame:
    """Keep successful, positive records: ``success`` = (column, accepted values); ``positive`` columns > 0;
    ``exclude`` drops listed values (test servers, operator top-ups, sentinel transactions); ``exclude_pattern`` =
    (column, regex) drops matching rows."""
    cond = F.lit(True)
    if success:
        cond = cond & F.col(success[0]).isin(*success[1])
    for c in positive:
        cond = cond & (F.col(c) > 0)
    for c, values in (exclude or {}).items():
        cond = cond & ~F.coalesce(F.col(c).isin(*values), F.lit(False))
    if exclude_pattern:
        cond = cond & ~F.coalesce(F.col(exclude_pattern[0]).rlike(exclude_pattern[1]), F.lit(False))
    return df.where(cond)


def localize(text: Column, kind: str, source_offset_hours: int = 7, report_offset_hours: int = 7,
             fmt: str = P.TIME_FORMAT) -> Column:
    """Event time in report time. Epoch ``seconds`` or ``millis`` are absolute and get the report offset; a
    ``format`` string (ISO or slash dates) is local to the source and gets ``report - source`` hours."""
    if kind == "seconds":
        return P.epoch_seconds_ntz(text.try_cast("bigint"), report_offset_hours)
    if kind == "millis":
        ms = text.try_cast("bigint") + F.lit(report_offset_hours * 3_600_000)
        return F.timestamp_add("MILLISECOND", ms, F.expr(P.EPOCH_NTZ))
    return F.timestamp_add("HOUR", F.lit(report_offset_hours - source_offset_hours), P.to_ntz(text, fmt))


def keep_report_days(df: DataFrame, start: str, end: str, col: str = "log_date") -> DataFrame:
    return df.where(F.to_date(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def path_field(path: Column, regex: str, default: str = "0") -> Column:
    """A field taken from the file path by the first group of ``regex``; ``default`` when it does not match."""
    v = F.regexp_extract(path, regex, 1)
    return F.when(v == "", F.lit(default)).otherwise(v)


def convert_amounts(payments: DataFrame, factor: float | None = None, rates: DataFrame | None = None,
                    currency_col: str = "currency", net_ratio_col: str | None = None,
                    columns: tuple[str, ...] = ("gross_amt", "net_amt")) -> DataFrame:
    """Amounts times a constant, or times a per-currency rate from ``rates`` (currency, rate; an unknown currency
    gives 0), and optionally net = gross times a per-row ratio."""
    out = payments
    if factor is not None:
        for c in columns:
            out = out.withColumn(c, F.col(c) * F.lit(factor))
    if rates is not None:
        r = rates.groupBy(F.col("currency").alias("_cur")).agg(F.max("rate").alias("_rate"))
        out = lookup_join(out, r, F.col(currency_col) == F.col("_cur"), "left")
        for c in columns:
            out = out.withColumn(c, F.col(c) * F.coalesce(F.col("_rate"), F.lit(0.0)))
        out = out.drop("_cur", "_rate")
    if net_ratio_col:
        out = out.withColumn("net_amt", F.col("gross_amt") * F.col(net_ratio_col))
    return out


def attach_items(charges: DataFrame, deliveries: DataFrame, prices: DataFrame | None = None,
                 store_channels: tuple[str, ...] = ("appstore", "playstore")) -> DataFrame:
    """Charges gain the item delivered for their transaction id; store purchases are repriced from the item list."""
    d = deliveries.groupBy("game_code", "trans_id").agg(F.min("item_id").alias("item_id"))
    out = charges.drop("item_id") if "item_id" in charges.columns else charges
    out = out.join(d, ["game_code", "trans_id"], "left")
    if prices is not None:
        priced = price_from_catalog(out, prices)
        store = F.col("pay_channel").isin(*store_channels)
        out = priced.withColumn("gross_amt", F.when(store, F.col("price_gross")).otherwise(F.col("gross_amt"))).drop(
            "price_gross")
    return out


def bucket_time(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a bucket of ``seconds`` (10 s, 1 min, 5 min ...)."""
    from playmetrics.operators.lifecycle import micros
    us = micros(ts)
    return F.timestamp_add("MICROSECOND", -(us % F.lit(seconds * 1_000_000)), ts)


def sum_platform_columns(df: DataFrame, columns: list[str], out: str = "ccu") -> DataFrame:
    """CCU as the sum of per-platform count columns (nulls as 0)."""
    total = None
    for c in columns:
        v = F.coalesce(F.col(c).cast("bigint"), F.lit(0))
        total = v if total is None else total + v
    return df.withColumn(out, total)
