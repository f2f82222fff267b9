"""Machine-health rules: conditional aggregation in one-minute tumbling bins.

A rule keeps its machines' readings inside a lookback, averages each input
signal per machine and minute, turns every average into a term, and adds the
weighted terms into ``composite_score``. Terms are not clamped and weights do
not sum to one. A minute alerts when the score is strictly above the rule's
threshold. A missing signal contributes a term of 0 while its average stays
visible as null.

Rules are data (:class:`HealthRule`), so one function serves all of them, on
batch and streaming input alike, and the fleet-wide alert list evaluates every
rule from a single aggregate over a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import bin_start, utc_date, window_filter

DEFAULT_LOOKBACK = timedelta(minutes=30)
BIN_SECONDS = 60


@dataclass(frozen=True)
class Signal:
    """An averaged input: the mean over readings of any of ``sensors``
    (exact names), taking ``|value|`` first when ``absolute`` is set."""

    column: str
    sensors: tuple[str, ...]
    absolute: bool = False
    output: bool = True

    @property
    def key(self) -> tuple[tuple[str, ...], bool]:
        return (self.sensors, self.absolute)


@dataclass(frozen=True)
class Term:
    """``weight * f(mean)`` with f one of up(a,b)=(x-a)/(b-a),
    down(a,b)=1-up(a,b), ratio(a)=x/a and dev(a,b)=|x-a|/b."""

    weight: float
    kind: str
    signal: str
    a: float
    b: float | None = None

    def expression(self, x: Column) -> Column:
        a = F.lit(float(self.a))
        if self.kind == "up":
            value = (x - a) / F.lit(float(self.b) - float(self.a))
        elif self.kind == "down":
            value = F.lit(1.0) - (x - a) / F.lit(float(self.b) - float(self.a))
        elif self.kind == "ratio":
            value = x / a
        elif self.kind == "dev":
            value = F.abs(x - a) / F.lit(float(self.b))
        else:
            raise ValueError(f"unknown term kind {self.kind!r}")
        return F.lit(float(self.weight)) * F.coalesce(value, F.lit(0.0))

    def sql(self, x: str) -> str:
        """The same term as a Spark SQL expression over column ``x``."""
        a = _num(self.a)
        if self.kind == "up":
            value = f"({x} - {a}) / {_num(float(self.b) - float(self.a))}"
        elif self.kind == "down":
            value = f"1.0D - ({x} - {a}) / {_num(float(self.b) - float(self.a))}"
        elif self.kind == "ratio":
            value = f"{x} / {a}"
        elif self.kind == "dev":
            value = f"abs({x} - {a}) / {_num(self.b)}"
        else:
            raise ValueError(f"unknown term kind {self.kind!r}")
        return f"{_num(self.weight)} * coalesce({value}, 0.0D)"


def _num(x: float) -> str:
    """A double literal in Spark SQL."""
    return f"CAST({float(x)!r} AS DOUBLE)"


def _text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in(values) -> str:
    return ", ".join(_text(v) for v in values)


@dataclass(frozen=True)
class HealthRule:
    name: str
    description: str
    machines: tuple[str, ...]
    signals: tuple[Signal, ...]
    terms: tuple[Term, ...]
    threshold: float
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def output_columns(self) -> list[str]:
        return [s.column for s in self.signals if s.output]

    def signal(self, column: str) -> Signal:
        for s in self.signals:
            if s.column == column:
                return s
        raise KeyError(column)

    @property
    def sensors(self) -> set[str]:
        return {name for s in self.signals for name in s.sensors}


MILLS = ("CNC-001", "CNC-002", "CNC-003", "CNC-005")

# The fourteen rules: machines, input sensors, term weights and bounds, and
# alert thresholds, as the plant's health monitoring defines them.
RULES: tuple[HealthRule, ...] = (
    HealthRule(
        "bearing_wear", "Spindle bearing wear: hot, vibrating spindle drawing more power", MILLS,
        (Signal("avg_spindle_temp", ("Spindle Temperature",)),
         Signal("avg_vibration", ("Spindle Vibration",)),
         Signal("avg_power", ("Power Consumption",))),
        (Term(0.35, "up", "avg_spindle_temp", 30, 75),
         Term(0.35, "ratio", "avg_vibration", 0.25),
         Term(0.20, "up", "avg_power", 5, 35)),
        0.65),
    HealthRule(
        "coolant_failure", "Coolant failure: falling coolant flow with a rising spindle temperature", MILLS,
        (Signal("avg_coolant_flow", ("Coolant Flow Rate",)),
         Signal("avg_spindle_temp", ("Spindle Temperature",))),
        (Term(0.40, "down", "avg_coolant_flow", 3, 20),
         Term(0.40, "up", "avg_spindle_temp", 30, 75)),
        0.60),
    HealthRule(
        "laser_nozzle", "Laser nozzle wear: hot nozzle or head and drifting beam alignment", ("LSR-001", "LSR-002"),
        (Signal("avg_nozzle_temp", ("Nozzle Temperature", "Laser Head Temperature")),
         Signal("avg_beam_align", ("Beam Alignment", "Focus Position Accuracy"), absolute=True)),
        (Term(0.35, "up", "avg_nozzle_temp", 30, 100),
         Term(0.35, "ratio", "avg_beam_align", 0.2)),
        0.65),
    HealthRule(
        "hydraulic_leak", "Hydraulic leak: hot oil with a dropping oil level", ("PRB-001",),
        (Signal("avg_oil_temp", ("Hydraulic Oil Temperature",)),
         Signal("avg_oil_level", ("Hydraulic Oil Level",))),
        (Term(0.45, "up", "avg_oil_temp", 20, 75),
         Term(0.35, "down", "avg_oil_level", 50, 100)),
        0.55),
    HealthRule(
        "weld_gas", "Weld shielding-gas fault: unstable arc voltage and hot torch", ("WLD-001", "WLD-002"),
        (Signal("avg_arc_voltage", ("Arc Voltage",)),
         Signal("avg_interpass_temp", ("Interpass Temperature", "Torch Temperature"))),
        (Term(0.40, "dev", "avg_arc_voltage", 25, 5),
         Term(0.35, "up", "avg_interpass_temp", 10, 220)),
        0.60),
    HealthRule(
        "metrology_drift", "Measuring machine drift: enclosure temperature off and accuracy delta growing",
        ("CMM-001",),
        (Signal("avg_enclosure_temp", ("Enclosure Temperature",)),
         Signal("avg_accuracy", ("Measurement Accuracy Delta",))),
        (Term(0.35, "dev", "avg_enclosure_temp", 20, 1.5),
         Term(0.35, "ratio", "avg_accuracy", 4)),
        0.50),
    HealthRule(
        "reflow_profile", "Reflow oven profile drift: reflow zone temperature or conveyor speed off target",
        ("RFL-001",),
        (Signal("avg_zone3", ("Reflow Zone Temperature",)),
         Signal("avg_zone1", ("Preheat Zone Temperature",)),
         Signal("avg_zone2", ("Soak Zone Temperature",)),
         Signal("avg_conveyor_speed", ("Conveyor Speed",), output=False)),
        (Term(0.50, "dev", "avg_zone3", 240, 30),
         Term(0.30, "dev", "avg_conveyor_speed", 60, 40)),
        0.55),
    HealthRule(
        "oxygen_ingress", "Oxygen ingress in a metal printer: oxygen level and powder bed temperature rising",
        ("ADD-001",),
        (Signal("avg_o2", ("Inert Gas O2 Level",)),
         Signal("avg_powder_temp", ("Powder Bed Temperature",))),
        (Term(0.50, "ratio", "avg_o2", 1000),
         Term(0.30, "up", "avg_powder_temp", 30, 160)),
        0.50),
    HealthRule(
        "crane_brake", "Crane brake wear: thin brake pads and a hot hoist motor", ("CRN-001",),
        (Signal("avg_brake_thickness", ("Brake Pad Thickness",)),
         Signal("avg_motor_temp", ("Hoist Motor Temperature",))),
        (Term(0.50, "down", "avg_brake_thickness", 2, 12),
         Term(0.35, "up", "avg_motor_temp", 20, 90)),
        0.55),
    HealthRule(
        "pump_cavitation", "Pump cavitation: pump vibration up while flow drops", ("HTB-001",),
        (Signal("avg_pump_vib", ("Pump Vibration",)),
         Signal("avg_flow", ("Flow Rate",))),
        (Term(0.35, "ratio", "avg_pump_vib", 0.35),
         Term(0.25, "down", "avg_flow", 5, 100)),
        0.55),
    HealthRule(
        "edm_wire", "Wire EDM wire fault: wire tension off target and dielectric conductivity rising",
        ("EDM-001",),
        (Signal("avg_wire_tension", ("Wire Tension",)),
         Signal("avg_dielectric_cond", ("Dielectric Conductivity",))),
        (Term(0.40, "dev", "avg_wire_tension", 15, 10),
         Term(0.35, "ratio", "avg_dielectric_cond", 30)),
        0.55),
    HealthRule(
        "lathe_spindle", "Lathe spindle fault: hot and vibrating spindle", ("LTH-001", "LTH-002"),
        (Signal("avg_spindle_temp", ("Spindle Temperature",)),
         Signal("avg_vibration", ("Spindle Vibration",))),
        (Term(0.30, "up", "avg_spindle_temp", 25, 70),
         Term(0.40, "ratio", "avg_vibration", 0.20)),
        0.55),
    HealthRule(
        "paint_booth", "Paint booth climate fault: booth temperature or humidity off target", ("PNT-001", "PNT-002"),
        (Signal("avg_temp", ("Booth Temperature",)),
         Signal("avg_humidity", ("Booth Humidity",))),
        (Term(0.40, "dev", "avg_temp", 22, 5),
         Term(0.40, "dev", "avg_humidity", 55, 20)),
        0.55),
    HealthRule(
        "assembly_station", "Assembly station fault: soldering iron temperature off or ESD strap voltage high",
        ("ASM-001",),
        (Signal("avg_iron_temp", ("Soldering Iron Temperature",)),
         Signal("avg_esd", ("ESD Wrist Strap Voltage",))),
        (Term(0.40, "dev", "avg_iron_temp", 350, 50),
         Term(0.35, "ratio", "avg_esd", 5)),
        0.55),
)

RULES_BY_NAME = {r.name: r for r in RULES}


def _signal_keys(rules: tuple[HealthRule, ...]) -> dict[tuple, str]:
    """Distinct averaged inputs over a set of rules, each with an internal
    column name, so that a signal shared by rules is aggregated once."""
    keys: dict[tuple, str] = {}
    for rule in rules:
        for s in rule.signals:
            keys.setdefault(s.key, f"_sig{len(keys)}")
    return keys


def minute_signals(tel: DataFrame, rules: tuple[HealthRule, ...], as_of: datetime | None,
                   lookback: timedelta | None = DEFAULT_LOOKBACK, only_rule_sensors: bool = False,
                   event_time_window: bool = False) -> DataFrame:
    """One row per machine and minute of the rules' machines in the lookback,
    with one averaged column per distinct signal.

    This is the single shared aggregate: a conditional ``avg`` per signal,
    with partial aggregation before the shuffle on (machine, minute). With
    ``as_of`` None every row counts (a stream); ``event_time_window`` groups
    by Spark's ``window`` so that a watermark can close minutes and drop
    their state.
    """
    keys = _signal_keys(rules)
    machines = sorted({m for r in rules for m in r.machines})
    cond = F.col("machine_id").isin(machines)
    if as_of is not None:
        cond = cond & window_filter(tel, as_of, lookback)
    if only_rule_sensors:
        cond = cond & F.col("sensor_name").isin(sorted({n for r in rules for n in r.sensors}))
    # Expressions are written as Spark SQL text: one call per expression
    # keeps planning fast however many rules there are.
    aggs = []
    for (sensors, absolute), name in keys.items():
        v = "abs(value)" if absolute else "value"
        aggs.append(F.expr(f"avg(CASE WHEN sensor_name IN ({_in(sensors)}) AND value IS NOT NULL "
                           f"AND NOT isnan(value) THEN {v} END) AS {name}"))
    if event_time_window:
        return (tel.where(cond)
                .groupBy(F.window("timestamp", f"{BIN_SECONDS} seconds").alias("_w"), F.col("machine_id"))
                .agg(*aggs)
                .select(F.col("_w.start").alias("timestamp"), "machine_id", *keys.values()))
    return (
        tel.where(cond)
        .groupBy(bin_start("timestamp", BIN_SECONDS).alias("timestamp"), F.col("machine_id"))
        .agg(*aggs)
    )


def _score(rule: HealthRule, keys: dict[tuple, str]) -> Column:
    return F.expr(_score_sql(rule, keys))


def _score_sql(rule: HealthRule, keys: dict[tuple, str]) -> str:
    """The weighted sum of the rule's terms, added in the listed order."""
    return " + ".join(f"({term.sql(keys[rule.signal(term.signal).key])})" for term in rule.terms)


def rule_scores(tel: DataFrame, rule: HealthRule, as_of: datetime,
                lookback: timedelta | None = DEFAULT_LOOKBACK) -> DataFrame:
    """Per-minute score of one rule: bin start, machine, the rule's averages,
    ``composite_score`` and ``alert`` ('ALERT' or 'OK')."""
    keys = _signal_keys((rule,))
    agg = minute_signals(tel, (rule,), as_of, lookback)
    score = _score(rule, keys)
    outputs = [F.col(keys[s.key]).alias(s.column) for s in rule.signals if s.output]
    return (
        agg.select("timestamp", "machine_id", *outputs, score.alias("composite_score"))
        .withColumn("alert", F.when(F.col("composite_score") > F.lit(float(rule.threshold)), "ALERT")
                    .otherwise("OK"))
    )


def score_all_rules(agg: DataFrame, rules: tuple[HealthRule, ...] = RULES, alerts_only: bool = True) -> DataFrame:
    """Every applicable rule for every (machine, minute) row of
    :func:`minute_signals`, as rows (timestamp, machine_id, rule,
    composite_score, description, alert). Each rule's score is computed once
    per row; the rules then become an array of structs that is filtered and
    inlined, so all rules come from one aggregate."""
    keys = _signal_keys(rules)
    scored = agg.select("timestamp", "machine_id",
                        *[F.expr(f"{_score_sql(rule, keys)} AS _score{i}") for i, rule in enumerate(rules)])
    entries = []
    for i, rule in enumerate(rules):
        alert = f"_score{i} > {_num(rule.threshold)}"
        keep = f"machine_id IN ({_in(rule.machines)})" + (f" AND {alert}" if alerts_only else "")
        entries.append(f"CASE WHEN {keep} THEN named_struct('rule', {_text(rule.name)}, 'composite_score', "
                       f"_score{i}, 'description', {_text(rule.description)}, 'alert', "
                       f"CASE WHEN {alert} THEN 'ALERT' ELSE 'OK' END) END")
    kept = F.expr(f"filter(array({', '.join(entries)}), e -> e IS NOT NULL)")
    return scored.select("timestamp", "machine_id", F.inline(kept))


def alert_minutes(tel: DataFrame, as_of: datetime | None, lookback: timedelta | None = DEFAULT_LOOKBACK,
                  rules: tuple[HealthRule, ...] = RULES) -> DataFrame:
    """The alerting minutes of all rules in the lookback, tagged with the
    rule name and description, in no particular order: the input for jobs
    that aggregate or join the alerts, which would waste a global sort.

    Equal to the union of the rules' ``ALERT`` rows, but computed from one
    scan and one aggregate. Only the rules' own sensors are read, since a
    minute without them scores 0 and cannot alert.
    """
    agg = minute_signals(tel, rules, as_of, lookback, only_rule_sensors=True)
    return score_all_rules(agg, rules).select("timestamp", "machine_id", "rule", "composite_score", "description",
                                              "alert")


def health_alerts(tel: DataFrame, as_of: datetime, lookback: timedelta | None = DEFAULT_LOOKBACK,
                  rules: tuple[HealthRule, ...] = RULES) -> DataFrame:
    """Fleet health alerts: :func:`alert_minutes`, newest first."""
    return alert_minutes(tel, as_of, lookback, rules).orderBy(F.col("timestamp").desc(), "machine_id", "rule")


def latest_per_machine_rule(alerts: DataFrame) -> DataFrame:
    """Newest alerting minute per machine and rule (one row per pair)."""
    newest = F.max_by(F.struct("timestamp", "composite_score", "description", "alert"), F.col("timestamp"))
    return (
        alerts.groupBy("machine_id", "rule").agg(newest.alias("_n"))
        .select(F.col("_n.timestamp").alias("timestamp"), "machine_id", "rule",
                F.col("_n.composite_score").alias("composite_score"),
                F.col("_n.description").alias("description"), F.col("_n.alert").alias("alert"))
    )


def fleet_status(alerts: DataFrame) -> DataFrame:
    """Newest alerting rule row per machine with its score at two decimals;
    machines without alerts are absent. Ties at one minute go to the higher
    score, then the rule name."""
    rank = F.struct(-F.unix_micros("timestamp"), -F.col("composite_score"), F.col("rule"))
    pick = F.min_by(F.struct("timestamp", "rule", "composite_score", "description"), rank)
    return (
        alerts.groupBy("machine_id").agg(pick.alias("_n"))
        .select("machine_id", F.col("_n.timestamp").alias("timestamp"), F.col("_n.rule").alias("rule"),
                F.round(F.col("_n.composite_score"), 2).alias("composite_score"),
                F.col("_n.description").alias("description"))
    )


def fleet_peak_scores(alerts: DataFrame) -> DataFrame:
    """Highest alerting score per machine, with the number of alerting rows."""
    return alerts.groupBy("machine_id").agg(
        F.max("composite_score").alias("peak_score"), F.count(F.lit(1)).alias("alert_rows"))


def rule_alert_timeline(alerts: DataFrame) -> DataFrame:
    """Alerting rule rows per minute."""
    return alerts.groupBy("timestamp").agg(F.count(F.lit(1)).alias("alerts")).withColumnRenamed("timestamp", "minute")


def active_rule_alerts(tel: DataFrame, as_of: datetime, lookback: timedelta = DEFAULT_LOOKBACK,
                       active: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Rule alerts of the lookback whose minute starts within the last
    ``active`` span. The lookback cuts rows before binning, so this is not
    the same as the alert list over the shorter span (its first bin may be
    partial there)."""
    alerts = health_alerts(tel, as_of, lookback)
    return alerts.where(F.col("timestamp") > F.lit(as_of - active))


def alert_history_rollup(alerts: DataFrame) -> DataFrame:
    """Alerting minutes per machine, rule and UTC day, with the day's peak
    score and its first and last alerting minute: the fault history a
    planner charts for recurring faults. A partial aggregate, so a machine
    with many alerts adds only one row per task before the shuffle."""
    return alerts.groupBy("machine_id", "rule", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("alert_minutes"), F.max("composite_score").alias("peak_score"),
        F.min("timestamp").alias("first_minute"), F.max("timestamp").alias("last_minute"))


def rule_precision(alerts: DataFrame, log: DataFrame, horizon: timedelta = timedelta(days=1)) -> DataFrame:
    """Per rule: how many alerting minutes were followed by an alert-log row
    (model or statistical alert) on the same machine at or after the
    minute's start and within ``horizon`` of it, and that share. Rules
    whose alerts are rarely confirmed are candidates for a higher threshold.

    The test "is there a log row in [t, t + horizon)" is an as-of lookup,
    done without pairing rule minutes with log rows: time is cut into
    buckets of one ``horizon``; within each (machine, bucket) the earliest
    log row at or after each minute comes from a window over that bucket
    alone, and a minute with none there takes the first log row of the
    next bucket. Each window holds one machine's rows of one bucket, so a
    hot machine's history is spread over many tasks."""
    width = int(horizon.total_seconds() * 1_000_000)
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(width)).cast("bigint")
    minutes = alerts.select("machine_id", "timestamp", "rule", F.lit(0).alias("_kind"))
    marks = log.select("machine_id", "timestamp", F.lit(None).cast("string").alias("rule"), F.lit(1).alias("_kind"))
    events = minutes.unionByName(marks).where(F.col("timestamp").isNotNull()).withColumn("_bucket", bucket)
    ahead = (Window.partitionBy("machine_id", "_bucket").orderBy("timestamp", "_kind")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    scanned = events.withColumn("_next", F.min(F.when(F.col("_kind") == 1, F.col("timestamp"))).over(ahead))
    first_next = (marks.where(F.col("timestamp").isNotNull())
                  .groupBy("machine_id", (bucket - 1).alias("_bucket")).agg(F.min("timestamp").alias("_spill")))
    rule_rows = scanned.where(F.col("_kind") == 0).join(first_next, ["machine_id", "_bucket"], "left")
    nxt = F.coalesce("_next", "_spill")
    followed = nxt.isNotNull() & (F.unix_micros(nxt) - F.unix_micros("timestamp") < F.lit(width))
    return (rule_rows.groupBy("rule")
            .agg(F.count(F.lit(1)).alias("alert_minutes"), F.count_if(followed).alias("followed"))
            .withColumn("precision", F.col("followed") / F.col("alert_minutes")))
