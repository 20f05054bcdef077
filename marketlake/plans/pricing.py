"""Next-day reference prices, price limits and statuses for stocks and funds.

Each function takes whole-market DataFrames and returns one; the universe is
priced in a single plan instead of one security per call. Lookups against the
security master, quotes and listing records are joins on small dimensions that
adaptive execution broadcasts once their measured size allows it; the large
tables (daily bars) are only read through date filters that reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import config as C
from marketlake.functions.prices import (
    PRICE,
    RATIO,
    ceil_to_tick,
    dec,
    floor_to_tick,
    round_to_tick,
)
from marketlake.operators.relational import asof_lookup, effective_at, latest_per_key
from marketlake.plans.context import RunDay

# ---- corporate actions ----------------------------------------------------------------


def active_actions(actions: DataFrame, securities: DataFrame) -> DataFrame:
    """Priced, non-void actions (an action id counts once), with the security code."""
    a = actions.dropDuplicates(["action_id"])
    a = a.where(
        F.col("rights_type").isin(*C.PRICED_ACTION_TYPES)
        & (F.col("status").isNull() | ~F.col("status").isin(*C.VOID_ACTION_STATUSES))
    )
    return a.join(securities.select("sec_id", "sec_code"), on="sec_id", how="inner")


def active_corporate_actions(actions: DataFrame, securities: DataFrame, run: RunDay) -> DataFrame:
    """Distinct ``(sec_code, rights_date)`` of active actions going ex on N."""
    act = active_actions(actions.where(F.col("rights_date") == F.lit(run.next_day)), securities)
    return act.select("sec_code", "rights_date").distinct()


def last_close_before(probes: DataFrame, bars: DataFrame, date_col: str = "rights_date") -> DataFrame:
    """Latest non-null daily close strictly before each ``(sec_code, date_col)``."""
    closes = bars.where(F.col("close_price").isNotNull()).select("sec_code", "trans_date", "close_price")
    return asof_lookup(probes, closes, "sec_code", date_col, "trans_date", ["close_price"])


def ex_rights_terms(
    actions: DataFrame,
    securities: DataFrame,
    bars: DataFrame,
    *,
    on_date=None,
    up_to=None,
) -> DataFrame:
    """Theoretical ex-rights price and adjustment ratio per ``(sec_code, rights_date)``.

    With P the last close before the ex-date (in dong): cash dividends are
    ignored when they reach P, rights issues count only when priced below P, and
    ``adjust_price = (P - cash + issue_value) / (1 + stockdiv + kinddiv + issue)``,
    ``ratio = adjust_price / P``, ``div_ratio = cash / P``. Besides the published
    columns the frame carries ``current_close`` (P) and ``issue_value``.
    """
    a = actions
    if on_date is not None:
        a = a.where(F.col("rights_date") == F.lit(on_date))
    if up_to is not None:
        a = a.where(F.col("rights_date") <= F.lit(up_to))
    act = active_actions(a, securities)
    last = last_close_before(act.select("sec_code", "rights_date"), bars)
    p = (F.col("close_price") * F.lit(1000)).cast("decimal(21,1)")
    j = act.join(last.select("sec_code", "rights_date", p.alias("P")), ["sec_code", "rights_date"])
    j = j.where(F.col("P") != 0)

    zero4 = dec("0.0000")
    zero10 = dec("0E-10")
    share = F.coalesce(F.col("share_ratio"), zero10)
    kind = F.col("rights_type")
    issue_ok = (kind == "ISSUE") & (F.coalesce(F.col("issue_price"), zero4) < F.col("P"))
    g = j.groupBy("sec_code", "rights_date").agg(
        F.max("P").alias("P"),
        F.sum(F.when(kind == "DIVIDEND", F.coalesce(F.col("dividend_per_share"), zero4)).otherwise(zero4)).alias("cash_raw"),
        F.sum(F.when(kind == "STOCKDIV", share).otherwise(zero10)).alias("stockdiv_raw"),
        F.sum(F.when(kind == "KINDDIV", share).otherwise(zero10)).alias("kinddiv_raw"),
        F.sum(F.when(issue_ok, share).otherwise(zero10)).alias("issue_raw"),
        F.sum(F.when(issue_ok, share * F.coalesce(F.col("issue_price"), zero4)).otherwise(F.lit(0))).alias("issue_value_raw"),
        F.max(F.when(issue_ok, 1).otherwise(0)).alias("has_issue"),
    )
    cash = F.when(F.col("cash_raw") >= F.col("P"), zero4).otherwise(F.col("cash_raw")).cast("decimal(20,4)")
    g = g.withColumn("cash", cash)
    num = (F.col("P") - F.col("cash") + F.col("issue_value_raw")).cast("decimal(26,14)")
    den = (F.lit(1) + F.col("stockdiv_raw") + F.col("kinddiv_raw") + F.col("issue_raw")).cast("decimal(16,10)")
    g = g.withColumn("_num", num).withColumn("_den", den)
    return g.select(
        "sec_code",
        "rights_date",
        (F.col("_num") / F.col("_den")).cast(PRICE).alias("adjust_price"),
        F.col("cash").alias("dividend"),
        (F.col("_num") / (F.col("_den") * F.col("P")).cast("decimal(27,11)")).cast(RATIO).alias("ratio"),
        (F.col("cash") / F.col("P")).cast(RATIO).alias("div_ratio"),
        F.col("stockdiv_raw").cast(RATIO).alias("stockdiv"),
        F.col("kinddiv_raw").cast(RATIO).alias("kinddiv"),
        F.col("issue_raw").cast(RATIO).alias("issue"),
        F.when(F.col("has_issue") == 1, "Y").otherwise("N").alias("issue_flag"),
        F.col("P").cast(PRICE).alias("current_close"),
        F.col("issue_value_raw").cast("decimal(38,14)").alias("issue_value"),
    )


TERMS_COLUMNS = [
    "sec_code",
    "rights_date",
    "adjust_price",
    "dividend",
    "ratio",
    "div_ratio",
    "stockdiv",
    "kinddiv",
    "issue",
    "issue_flag",
]


def rights_summary(actions: DataFrame, securities: DataFrame, run: RunDay) -> DataFrame:
    """Per security: cash dividend total and summed dividend yield of actions going ex on N."""
    act = active_actions(actions.where(F.col("rights_date") == F.lit(run.next_day)), securities)
    zero4, zero10 = dec("0.0000"), dec("0E-10")
    sums = act.groupBy("sec_id").agg(
        F.sum(
            F.when(F.col("rights_type") == "DIVIDEND", F.coalesce(F.col("dividend_per_share"), zero4)).otherwise(zero4)
        ).alias("cash_dividend"),
        F.sum(
            F.when(F.col("rights_type") != "ISSUE", F.coalesce(F.col("dividend_yield"), zero10)).otherwise(zero10)
        ).alias("rights_flag"),
    )
    out = securities.select("sec_id", "sec_code").join(sums, "sec_id", "left")
    return out.select(
        "sec_id",
        "sec_code",
        F.coalesce(F.col("cash_dividend"), zero4).cast(PRICE).alias("cash_dividend"),
        F.coalesce(F.col("rights_flag"), zero10).cast(RATIO).alias("rights_flag"),
    )


# ---- listing ------------------------------------------------------------------------


def listing_records(listing_status: DataFrame) -> DataFrame:
    return listing_status.where(F.col("ipo_status_type").isin(*C.LISTED_TYPES))


def effective_listing_status(listing_status: DataFrame, run: RunDay) -> DataFrame:
    return effective_at(listing_status, run.next_day, "effective_date", "expiration_date")


def listed_universe(securities: DataFrame, listing_status: DataFrame, run: RunDay) -> DataFrame:
    """Stocks, funds and ETFs on the three exchanges whose company is listed on N (semi join)."""
    sec = securities.where(
        F.col("sec_type").isin(*C.EQUITY_TYPES) & F.col("exchange_code").isin(*C.EXCHANGES)
    )
    listed = effective_at(listing_records(listing_status), run.next_day, "effective_date", "expiration_date")
    sec = sec.join(listed.select("company_id"), on="company_id", how="left_semi")
    return sec.select("sec_id", "sec_code", "company_id", "sec_type", "exchange_code")


def first_listing_date(securities: DataFrame, listing_status: DataFrame, locale: str | None = "VN") -> DataFrame:
    """Earliest listing date per security (aggregated per company before the join)."""
    rec = listing_records(listing_status)
    if locale is not None:
        rec = rec.where(F.col("locale") == locale)
    first = rec.groupBy("company_id").agg(F.min("effective_date").alias("first_listed"))
    return securities.select("sec_code", "company_id").join(first, "company_id").select("sec_code", "first_listed")


# ---- statuses ---------------------------------------------------------------------------


def trailing_liquidity(bars: DataFrame, run: RunDay, lookback: int = C.LIQUIDITY_LOOKBACK_DAYS) -> DataFrame:
    """Last trade date and matched plus block volume over the working days D-lookback .. D-1."""
    end = run.calendar.previous_working_day(run.day)
    start = run.calendar.shift(end, -(lookback - 1))
    window = bars.where(F.col("trans_date").between(F.lit(start), F.lit(end)))
    window = window.select("sec_code", "exchange_code", "trans_date", "volume", "put_through_volume").dropDuplicates(
        ["sec_code", "exchange_code", "trans_date"]
    )
    vol = F.coalesce(F.col("volume"), F.lit(0)) + F.coalesce(F.col("put_through_volume"), F.lit(0))
    return window.groupBy("sec_code", "exchange_code").agg(
        F.max("trans_date").alias("last_trade_date"),
        F.sum(vol).cast("bigint").alias("hist_volume"),
    )


def trade_status(
    universe: DataFrame,
    listing_status: DataFrame,
    quotes: DataFrame,
    liquidity: DataFrame,
    run: RunDay,
) -> DataFrame:
    """NWE for a first listing on N, NRM when the quote traded, SNE/SLS when dormant, else NRM."""
    first = (
        listing_records(listing_status).groupBy("company_id").agg(F.min("effective_date").alias("_first"))
    )
    q = quotes.select(F.col("code").alias("sec_code"), F.col("nm_trading_qtty").alias("_qty"))
    liq = latest_per_key(liquidity, ["sec_code"], [F.col("last_trade_date"), F.col("exchange_code")])
    liq = liq.select("sec_code", F.col("exchange_code").alias("_liq_exchange"), F.col("hist_volume").alias("_hist"))
    j = universe.join(first, "company_id", "left").join(q, "sec_code", "left").join(liq, "sec_code", "left")
    status = (
        F.when(F.col("_first") == F.lit(run.next_day), "NWE")
        .when(F.col("_qty") > 0, "NRM")
        .when((F.col("_hist") < C.DORMANT_VOLUME) & (F.col("_liq_exchange") == "UPCOM"), "SNE")
        .when(F.col("_hist") < C.DORMANT_VOLUME, "SLS")
        .otherwise("NRM")
    )
    return j.select("sec_code", status.alias("trade_status"))


def sanction_status(universe: DataFrame, listing_status: DataFrame, run: RunDay) -> DataFrame:
    """SUS when suspended, TFR when restricted (NRM off the main board on a Friday), else NRM."""
    rec = listing_status.where(F.col("ipo_status_type").isin(C.RESTRICTED_TYPE, C.SUSPENDED_TYPE))
    rec = effective_at(rec, run.next_day, "effective_date", "expiration_date")
    latest = latest_per_key(
        rec.select("company_id", "effective_date", "ipo_status_type", "status_id"),
        ["company_id"],
        [F.col("effective_date"), F.col("ipo_status_type") == C.SUSPENDED_TYPE, F.col("status_id")],
    ).select("company_id", F.col("ipo_status_type").alias("_sanction"))
    j = universe.join(latest, "company_id", "left")
    restricted_off_main = "NRM" if run.is_friday_next else "TFR"
    status = (
        F.when(F.col("_sanction").isNull(), "NRM")
        .when(F.col("_sanction") == C.SUSPENDED_TYPE, "SUS")
        .when(F.col("exchange_code") == "HOSTC", "TFR")
        .otherwise(restricted_off_main)
    )
    return j.select("sec_code", status.alias("sanction_status"))


# ---- current price ------------------------------------------------------------------------


def closing_quote() -> Column:
    """Closing price of a quote in dong: floor 03 uses the rounded average, others the close."""
    avg = F.when(F.col("average_price") == 0, F.col("basic_price")).otherwise(F.col("average_price"))
    close = F.when(F.col("close_price") == 0, F.col("basic_price")).otherwise(F.col("close_price"))
    return F.when(F.col("floor_code") == "03", F.round(F.round(avg, 0), -2)).otherwise(F.round(close, 0)).cast(PRICE)


def quoted_limits() -> list[Column]:
    """A quote's own limits in dong, as ``quoted_ceiling`` and ``quoted_floor``; floor 10 quotes them in tens."""
    unit = F.when(F.col("floor_code") == "10", dec(10)).otherwise(dec(1))
    return [(F.col(f"{side}_price") * unit).cast(PRICE).alias(f"quoted_{side}") for side in ("ceiling", "floor")]


def quote_price(quotes: DataFrame) -> DataFrame:
    return quotes.select(F.col("code").alias("sec_code"), closing_quote().alias("quote_price"))


def history_price(bars: DataFrame, day) -> DataFrame:
    """Daily-bar price on ``day`` in dong, by the bar's exchange rule."""
    b = bars.where(F.col("trans_date") == F.lit(day)).select(
        "sec_code", "exchange_code", "average_price", "close_price"
    ).dropDuplicates(["sec_code"])
    ex = F.col("exchange_code")
    price = (
        F.when(ex == "UPCOM", F.round(F.col("average_price"), 1))
        .when(ex == "HNX", F.round(F.col("close_price"), 1))
        .when(ex == "HOSTC", F.round(F.col("close_price"), 3))
    ) * F.lit(1000)
    return b.select("sec_code", price.cast(PRICE).alias("history_price"))


def new_listing_price(securities: DataFrame, listing_status: DataFrame, run: RunDay) -> DataFrame:
    """Base price of a listing record that starts on N (Vietnamese record preferred)."""
    rec = listing_records(listing_status).where(F.col("effective_date") == F.lit(run.next_day))
    best = latest_per_key(
        rec.select("company_id", "base_price", "locale", "status_id"),
        ["company_id"],
        [F.col("locale") == "VN", -F.col("status_id")],
    )
    return securities.select("sec_code", "company_id").join(best, "company_id").select(
        "sec_code", F.col("base_price").cast(PRICE).alias("listing_price")
    )


def current_price(
    universe: DataFrame,
    securities: DataFrame,
    quotes: DataFrame,
    bars: DataFrame,
    listing_status: DataFrame,
    run: RunDay,
) -> DataFrame:
    """Current price per security: quote, else daily bar on D, else a listing starting on N.

    A row that is found wins even when its price is NULL, so presence is carried
    as a flag rather than inferred from the value.
    """
    q = quote_price(quotes).withColumn("_q", F.lit(True))
    h = history_price(bars, run.day).withColumn("_h", F.lit(True))
    lp = new_listing_price(securities, listing_status, run).withColumn("_l", F.lit(True))
    j = universe.select("sec_code").join(q, "sec_code", "left").join(h, "sec_code", "left").join(lp, "sec_code", "left")
    price = (
        F.when(F.col("_q"), F.col("quote_price"))
        .when(F.col("_h"), F.col("history_price"))
        .when(F.col("_l"), F.col("listing_price"))
    )
    source = (
        F.when(F.col("_q"), "quote").when(F.col("_h"), "history").when(F.col("_l"), "listing").otherwise("none")
    )
    return j.select("sec_code", price.cast(PRICE).alias("current_price"), source.alias("source"))


def raw_reference_price(universe: DataFrame, current: DataFrame, terms_on_next: DataFrame) -> DataFrame:
    """The ex-rights price where an action goes ex on N, else the current price."""
    t = terms_on_next.select("sec_code", F.col("adjust_price").alias("_adj"), F.lit(True).alias("_t"))
    j = universe.select("sec_code").join(current.select("sec_code", "current_price"), "sec_code", "left")
    j = j.join(t, "sec_code", "left")
    raw = F.when(F.col("_t"), F.col("_adj")).otherwise(F.col("current_price"))
    return j.select(
        "sec_code",
        raw.cast(PRICE).alias("raw_price"),
        F.coalesce(F.col("_t"), F.lit(False)).alias("ex_rights"),
    )


# ---- ticks and bands ---------------------------------------------------------------------


def market_of(exchange: Column) -> Column:
    m = None
    for ex, mk in C.MARKET_OF_EXCHANGE.items():
        m = F.when(exchange == ex, mk) if m is None else m.when(exchange == ex, mk)
    return m


def class_of(sec_type: Column) -> Column:
    m = None
    for t, k in C.CLASS_OF_TYPE.items():
        m = F.when(sec_type == t, k) if m is None else m.when(sec_type == t, k)
    return m.otherwise("ST")


def tick_size(market: Column, klass: Column, price: Column) -> Column:
    """Tick by market, fund class and price tier."""
    sto = (
        F.when(klass == "EF", dec(10))
        .when(price < 10000, dec(10))
        .when(price < 50000, dec(50))
        .otherwise(dec(100))
    )
    stx = F.when(klass.isin("EF", "MF"), dec(1)).otherwise(dec(100))
    return F.when(market == "STO", sto).when(market == "STX", stx).when(market == "UPX", dec(100))


def band(market: Column, wide: Column) -> Column:
    normal = F.when(market == "STO", dec("0.07")).when(market == "STX", dec("0.10")).when(market == "UPX", dec("0.15"))
    wider = F.when(market == "STO", dec("0.20")).when(market == "STX", dec("0.30")).when(market == "UPX", dec("0.40"))
    return F.when(wide, wider).otherwise(normal)


def price_limits(df: DataFrame, price: str = "raw_price", wide: str = "wide_band") -> DataFrame:
    """Basic, ceiling and floor from a raw price, market, class and band flag.

    ``df`` needs ``market``, ``klass``, ``price`` and ``wide``. The basic price is the
    raw price rounded half up to its tick. The ceiling is ``C * (1 + band)``
    rounded down to the tick of that value (C is the raw price on STO and the raw
    price rounded to 100 elsewhere); the floor is ``B * (1 - band)`` rounded up.
    A limit equal to its base moves out by one nudge (10 on STO, else 100), the
    floor only above a minimum price.

    If ``df`` has a column ``by_quote``, rows where it is true take their limits from
    ``quoted_ceiling`` and ``quoted_floor`` instead of the band; a missing one stays null.
    """
    b = F.col(price)
    m, k = F.col("market"), F.col("klass")
    bw = band(m, F.col(wide))
    c_base = F.when(m == "STO", b).otherwise(F.round(b, -2))
    up = (c_base * (F.lit(1) + bw)).cast("decimal(28,8)")
    down = (b * (F.lit(1) - bw)).cast("decimal(28,8)")
    basic = round_to_tick(b, tick_size(m, k, b))
    ceiling = floor_to_tick(F.col("_up"), tick_size(m, k, F.col("_up")))
    floor_ = ceil_to_tick(F.col("_down"), tick_size(m, k, F.col("_down")))
    if "by_quote" in df.columns:
        ceiling = F.when(F.col("by_quote"), F.col("quoted_ceiling")).otherwise(ceiling)
        floor_ = F.when(F.col("by_quote"), F.col("quoted_floor")).otherwise(floor_)
    nudge = F.when(m == "STO", dec(10)).otherwise(dec(100))
    floor_allowed = (
        F.when(m == "STO", b >= 20).when(m == "STX", b > 200).when(m == "UPX", b >= 200).otherwise(F.lit(False))
    )
    out = df.withColumn("_up", up).withColumn("_down", down).withColumn("_cbase", c_base)
    out = out.withColumn("basic_price", basic).withColumn("_ceil", ceiling).withColumn("_floor", floor_)
    out = out.withColumn(
        "ceiling_price",
        F.when(F.col("_ceil") == F.col("_cbase"), F.col("_ceil") + nudge).otherwise(F.col("_ceil")).cast(PRICE),
    ).withColumn(
        "floor_price",
        F.when((F.col("_floor") == b) & floor_allowed, F.col("_floor") - nudge).otherwise(F.col("_floor")).cast(PRICE),
    )
    return out.drop("_up", "_down", "_cbase", "_ceil", "_floor")


class StockPricing:
    """The chain of stock-pricing steps for one run, sharing intermediate frames.

    With ``reuse`` set, the per-security results that several steps read
    (universe, current price, statuses, limits) are computed once and cut from
    their lineage with ``checkpoint()``; they hold one row per security, so the
    checkpoint is small next to the bar and tick scans behind it.
    """

    def __init__(self, securities, listing_status, quotes, bars, actions, run: RunDay, reuse: bool = False):
        self.securities = securities
        self.listing_status = listing_status
        self.quotes = quotes
        self.bars = bars
        self.actions = actions
        self.run = run
        self.reuse = reuse
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if not self.reuse:
            return build()
        if name not in self._memo:
            self._memo[name] = build().checkpoint(eager=True)
        return self._memo[name]

    def universe(self) -> DataFrame:
        return self._once("universe", lambda: listed_universe(self.securities, self.listing_status, self.run))

    def current(self) -> DataFrame:
        return self._once(
            "current",
            lambda: current_price(self.universe(), self.securities, self.quotes, self.bars, self.listing_status, self.run),
        )

    def terms_on_next(self) -> DataFrame:
        return self._once(
            "terms_on_next", lambda: ex_rights_terms(self.actions, self.securities, self.bars, on_date=self.run.next_day)
        )

    def raw(self) -> DataFrame:
        return raw_reference_price(self.universe(), self.current(), self.terms_on_next())

    def liquidity(self) -> DataFrame:
        return trailing_liquidity(self.bars, self.run)

    def trade_status(self) -> DataFrame:
        return self._once(
            "trade_status",
            lambda: trade_status(self.universe(), self.listing_status, self.quotes, self.liquidity(), self.run),
        )

    def sanction_status(self) -> DataFrame:
        return self._once("sanction_status", lambda: sanction_status(self.universe(), self.listing_status, self.run))

    def rights(self) -> DataFrame:
        return rights_summary(self.actions, self.securities, self.run)

    def limits(self) -> DataFrame:
        return self._once("limits", self._limits)

    def _limits(self) -> DataFrame:
        """Basic, ceiling and floor per listed security with a positive raw price.

        New or dormant UPCOM securities that didn't trade and have no rights keep the limits of their quote.
        """
        quoted = self.quotes.select(
            F.col("code").alias("sec_code"), (F.col("total_volume_traded") == 0).alias("_untraded"), *quoted_limits()
        )
        u = self.universe().select("sec_code", "sec_type", "exchange_code")
        j = (
            u.join(self.raw(), "sec_code")
            .join(self.current().select("sec_code", "current_price"), "sec_code", "left")
            .join(self.trade_status(), "sec_code", "left")
            .join(self.rights().select("sec_code", "cash_dividend", "rights_flag"), "sec_code", "left")
            .join(quoted, "sec_code", "left")
        )
        j = j.where(F.col("raw_price").isNotNull() & (F.col("raw_price") != 0))
        wide = F.col("trade_status").isin("NWE", "SNE") | (
            (F.coalesce(F.col("cash_dividend"), F.lit(0)) > 0) & (F.col("raw_price") == F.col("current_price"))
        )
        j = j.withColumn("wide_band", F.coalesce(wide, F.lit(False)))
        j = j.withColumn("market", market_of(F.col("exchange_code"))).withColumn("klass", class_of(F.col("sec_type")))
        idle = F.col("_untraded") & (F.coalesce("rights_flag", F.lit(0)) == 0) & F.col("trade_status").isin("NWE", "SNE")
        j = j.withColumn("by_quote", F.coalesce((F.col("market") == "UPX") & idle, F.lit(False)))
        return price_limits(j).drop("by_quote", "quoted_ceiling", "quoted_floor", "_untraded")
