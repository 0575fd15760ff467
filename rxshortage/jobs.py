"""One entry point per job: ``job(spark, base_dir)`` reads the input tables under
``base_dir`` (``shortage_reports``, ``report_pages``, ``drug_products``,
``active_ingredients``, ``explorer_requests``, ``catalogue_history``, ``report_filings`` as
Parquet) and returns the result.

Jobs that write (the combined table, the model, CSV exchange files, streams) do so
under a fresh folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshortage import schemas
from rxshortage.functions import literal_field, normalize_din
from rxshortage.plans import (approx, catalogue, combined, early_warning, evaluation, explorer, features, files,
                              insights, landing, pages, parity, record_time, recovery, reports, supply)
from rxshortage.plans import model as m
from rxshortage.sources import csv_files
from rxshortage.sources.writes import write_parquet
from rxshortage.streaming import refresh
from rxshortage.session import checkpoint_root, configure, run_folder
from rxshortage.sources.tables import Tables


def materializer(spark: SparkSession):
    """Writes a frame as a Parquet table below the shared checkpoint folder and reads
    it back, cutting its lineage. Later passes read only the columns they use."""
    root = checkpoint_root(spark)

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{root}/tables/{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return materialize


# Report columns the feature and model jobs read; the long reason cells are not among them.
FEATURE_INPUTS = ["en_drug_brand_name", "atc_description", "type", "actual_start_date",
                  "anticipated_start_date", "resolved", "tier_3"]
START_INPUTS = ["actual_start_date", "anticipated_start_date"]
# The same once type and start date are parsed.
DATED_COLUMNS = ["id", "din", "en_drug_brand_name", "atc_description", "report_type", "resolved", "tier_3", "start_date"]


def _facts(t: Tables, columns: list[str] | None = FEATURE_INPUTS) -> DataFrame:
    """Enriched current reports with their start date, carrying ``columns`` of the report."""
    return combined.with_start_date(
        combined.combined_dataset(t.reports, t.products, t.ingredients, columns))


def _starts(t: Tables) -> DataFrame:
    return reports.report_start_dates(reports.current_reports(t.reports, START_INPUTS))


# Report cleaning -------------------------------------------------------------------

def current_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per report id, its latest version by ``updated_date``."""
    return reports.current_reports(Tables(spark, base_dir).reports)


def parse_report_literals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type label and English shortage reason parsed from the literal cells."""
    return reports.parse_report_literals(reports.current_reports(Tables(spark, base_dir).reports))


def normalize_dins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw DIN text of reports and catalogue with its whole-number key."""
    t = Tables(spark, base_dir)
    return reports.normalize_dins(t.reports, t.products)


def report_start_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start instants of each current report, actual else anticipated."""
    return _starts(Tables(spark, base_dir))


def quarantine_bad_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows the model cannot use cleanly, with reason codes; both sides written."""
    t = Tables(spark, base_dir)
    folder = run_folder(spark, "quarantine")
    repeated = materializer(spark)(reports.repeated_ids(t.reports))
    write_parquet(reports.quarantine_bad_reports(t.reports, repeated), f"{folder}/quarantined", "quarantined reports")
    write_parquet(reports.clean_reports(t.reports, repeated), f"{folder}/clean", "clean reports")
    return spark.read.parquet(f"{folder}/quarantined")


# Catalogue ---------------------------------------------------------------------------

def manufacturer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct companies making a product with each ingredient name."""
    t = Tables(spark, base_dir)
    return catalogue.manufacturer_counts(t.ingredients, t.products)


def primary_ingredients(spark: SparkSession, base_dir: str) -> DataFrame:
    """First named ingredient line per product code in landed file order."""
    return catalogue.primary_ingredients(Tables(spark, base_dir).ingredients)


def drug_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """One catalogue row per DIN with class, primary ingredient and its manufacturer count."""
    t = Tables(spark, base_dir)
    return catalogue.drug_dimension(t.products, t.ingredients)


def ingest_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with normalised DINs and ingredient-line checks; writes both tables
    and quarantines ingredient lines without a product."""
    t = Tables(spark, base_dir)
    folder = run_folder(spark, "catalogue")
    products = catalogue.ingest_catalogue(t.products, t.ingredients)
    write_parquet(products, f"{folder}/products", "catalogue products")
    write_parquet(t.ingredients.join(t.products.select("drug_code"), "drug_code", "left_semi"),
                  f"{folder}/ingredients", "ingredient lines")
    write_parquet(catalogue.orphan_ingredients(t.ingredients, t.products),
                  f"{folder}/orphan_ingredients", "orphan ingredient lines")
    return spark.read.parquet(f"{folder}/products")


def orphan_ingredients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingredient lines whose product code is missing from the catalogue."""
    t = Tables(spark, base_dir)
    return catalogue.orphan_ingredients(t.ingredients, t.products)


def duplicate_product_dins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products sharing a normalised DIN and which one the dimension keeps."""
    return catalogue.duplicate_product_dins(Tables(spark, base_dir).products)


def recover_missing_dins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports without a readable DIN and the catalogue DIN their company and brand point to."""
    t = Tables(spark, base_dir)
    current = reports.current_reports(t.reports, ["din", "en_drug_brand_name", "company_name"])
    return recovery.recover_missing_dins(current, t.products)


# Enriched reports ------------------------------------------------------------------------

def combined_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched report table, written and read back."""
    t = Tables(spark, base_dir)
    folder = run_folder(spark, "combined")
    write_parquet(combined.combined_dataset(t.reports, t.products, t.ingredients), folder, "combined reports")
    return spark.read.parquet(folder)


def combined_dataset_null_key_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched table where reports and products without a DIN match each other."""
    t = Tables(spark, base_dir)
    return combined.combined_null_key_parity(t.reports, t.products, t.ingredients)


def unmatched_report_dins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report DINs missing from the catalogue, with report and shortage counts."""
    t = Tables(spark, base_dir)
    comb = combined.combined_dataset(t.reports, t.products, t.ingredients, ["type", "en_drug_brand_name"])
    return combined.unmatched_report_dins(comb, catalogue.drug_dimension(t.products, t.ingredients))


# Features ------------------------------------------------------------------------------

def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """History, future or undated side of each current report at the cutoff."""
    return features.time_split(_starts(Tables(spark, base_dir)))


def top_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten classes with the most history reports."""
    return features.top_classes(_facts(Tables(spark, base_dir)))


def latest_report_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest start date of any current report."""
    return features.latest_report_date(_starts(Tables(spark, base_dir)))


def drug_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring features of every drug as of the latest report date."""
    materialize = materializer(spark)
    facts = materialize(_facts(Tables(spark, base_dir)))
    return features.drug_features(facts, features.top_classes(facts), materialize)


def training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """History features before the cutoff with the recurrence label."""
    materialize = materializer(spark)
    facts = materialize(_facts(Tables(spark, base_dir)))
    return features.training_set(facts, materialize=materialize)


def drug_history_at_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortages before the cutoff, recency and recurrence per drug."""
    return features.drug_history_at_cutoff(_facts(Tables(spark, base_dir)))


# What was on record ---------------------------------------------------------------------

def catalogue_at_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue per DIN as it stood at the cutoff, at the export and at the refresh."""
    return record_time.catalogue_at_dates(Tables(spark, base_dir).history)


def _dated_reports(t: Tables, columns: list[str]) -> DataFrame:
    """Current reports with type label, start date and raw DIN text, carrying ``columns`` of the report."""
    current = reports.current_reports(t.reports, ["din", *columns])
    return combined.with_start_date(current.withColumn("report_type", literal_field("type", "label")))


def _without_catalogue(dated: DataFrame) -> DataFrame:
    return dated.withColumns({"din": normalize_din("din"), "manufacturer_count": F.lit(None)})


def _plain_facts(t: Tables) -> DataFrame:
    """Current reports with DIN, type and start date, before anything is added from a catalogue."""
    return _without_catalogue(_dated_reports(t, FEATURE_INPUTS + ["actual_end_date"]))


def _enriched(dated: DataFrame, t: Tables) -> DataFrame:
    """What the features read of :func:`_dated_reports` rows and their catalogue entry."""
    return combined.enrich_reports(dated.select(*DATED_COLUMNS), t.products, t.ingredients, ("start_date",)).drop(
        "primary_ingredient", "drug_class")


def point_in_time_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training features from what was on record before the cutoff, and nothing later."""
    t, materialize = Tables(spark, base_dir), materializer(spark)
    known = materialize(record_time.facts_on_record(_plain_facts(t), t.filings, t.history))
    return features.training_set(known, materialize=materialize)


def point_in_time_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out metrics with features as downloaded and with features as known at the cutoff.

    The reports are read, reduced to their current versions and parsed once for both.
    """
    t, materialize = Tables(spark, base_dir), materializer(spark)
    dated = materialize(_dated_reports(t, FEATURE_INPUTS + ["actual_end_date"]).select(*DATED_COLUMNS, "actual_end_date"))
    facts = {"as_downloaded": _enriched(dated, t),
             "as_known": record_time.facts_on_record(_without_catalogue(dated), t.filings, t.history).drop("actual_end_date")}
    sets = {n: materialize(features.training_set(materialize(f), materialize=materialize)) for n, f in facts.items()}
    return evaluation.compare_training_sets(spark, sets, materialize)


def warning_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every shortage of 2024 and 2025, how long before it the model had rated the drug high risk."""
    t, materialize = Tables(spark, base_dir), materializer(spark)
    facts = materialize(_plain_facts(t).drop("type", "actual_start_date", "anticipated_start_date"))
    model, top = early_warning.fit_at(facts, t.filings, t.history, early_warning.FIT_DATE, early_warning.MONTHS[0], materialize)
    monthly = early_warning.monthly_features(facts, t.filings, t.history, top, early_warning.MONTHS, materialize)
    return early_warning.warning_lead_time(facts, m.score_drugs(monthly, model))


def din_history_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per DIN, class and manufacturer count before and after the refresh."""
    t = Tables(spark, base_dir)
    export = pages.parsed_export(t.reports)
    return record_time.din_history_changes(
        export, pages.merge_report_refresh(export, pages.ingest_report_pages(t.pages)), t.history)


# Model -------------------------------------------------------------------------------

def _training(spark: SparkSession, base_dir: str):
    materialize = materializer(spark)
    facts = materialize(_facts(Tables(spark, base_dir)))
    return facts, *_training_on(facts, materialize), materialize


def _training_on(facts: DataFrame, materialize) -> tuple[DataFrame, DataFrame]:
    """Top classes and training set of stored enriched reports."""
    top = materialize(features.top_classes(facts))
    return top, materialize(features.training_set(facts, top=top, materialize=materialize))


def feature_scaling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered model inputs with training mean and population deviation."""
    return m.feature_scaling_stats(training_set(spark, base_dir))


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised training rows with labels and balanced weights."""
    _, _, training, materialize = _training(spark, base_dir)
    stats = materialize(m.feature_scaling_stats(training))
    return m.feature_matrix(training, stats)


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """About a fifth of training drugs held out by a hash of the DIN."""
    return evaluation.holdout_split(training_set(spark, base_dir))


def _trained(spark: SparkSession, base_dir: str):
    facts, top, training, materialize = _training(spark, base_dir)
    model = evaluation.fit_on(training, top, materialize)
    return facts, top, training, model, materialize


def train_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fits the risk model, saves it with its scaling and classes, returns coefficients."""
    _, _, _, model, _ = _trained(spark, base_dir)
    m.save_model(model, run_folder(spark, "risk-model"), spark)
    return m.coefficient_table(spark, model)


def _train_and_score(spark: SparkSession, facts: DataFrame, folder_name: str, table_name: str, materialize) -> DataFrame:
    """Trains on stored enriched reports, scores every drug and writes the sorted score table."""
    top, training = _training_on(facts, materialize)
    model = evaluation.fit_on(training, top, materialize)
    table = m.risk_scores(features.drug_features(facts, top, materialize), model, materialize)
    folder = run_folder(spark, folder_name)
    write_parquet(table, folder, table_name)
    return spark.read.parquet(folder)


def risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trains, scores every drug on all reports and writes the sorted score table."""
    materialize = materializer(spark)
    return _train_and_score(spark, materialize(_facts(Tables(spark, base_dir))), "risk-scores", "drug scores", materialize)


def refresh_risk_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trains and scores anew on the refreshed reports and shows how each drug's risk moved.

    The export is read, reduced to its current versions and parsed once for both runs,
    which then go side by side.
    """
    t, materialize = Tables(spark, base_dir), materializer(spark)
    columns = [*DATED_COLUMNS, "updated_date"]
    export = materialize(_dated_reports(t, FEATURE_INPUTS + ["updated_date"]).select(*columns))
    refresh = combined.with_start_date(pages.ingest_report_pages(t.pages))
    merged = pages.merge_report_refresh(export, refresh, columns)

    def scored(run: tuple[DataFrame, str, str]) -> DataFrame:
        reported, *names = run
        return _train_and_score(spark, materialize(_enriched(reported, t)), *names, materialize)
    runs = [(export, "risk-scores", "drug scores"), (merged, "refreshed-scores", "refreshed drug scores")]
    with ThreadPool(len(runs)) as pool:
        return explorer.risk_changes(*pool.map(inheritable_thread_target(spark)(scored), runs, chunksize=1))


def model_save_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saves the trained model, reloads it and scores all drugs without refitting."""
    facts, top, _, model, _ = _trained(spark, base_dir)
    path = run_folder(spark, "risk-model")
    m.save_model(model, path, spark)
    # A separate session (own SQL settings and temporary views) reads the stored model.
    loaded = m.load_model(spark.newSession(), path)
    scoring = features.drug_features(facts, m.top_classes_frame(spark, loaded))
    return m.score_drugs(scoring, loaded).select("din", "risk_score")


def eval_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC area of the trained model on its training drugs."""
    _, _, training, model, _ = _trained(spark, base_dir)
    return evaluation.eval_auc(spark, training, model)


def eval_threshold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and ratios on training drugs at thresholds 0.3, 0.5 and 0.7."""
    _, _, training, model, _ = _trained(spark, base_dir)
    return evaluation.eval_threshold_metrics(training, model)


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model inputs ranked by absolute standardised coefficient."""
    _, _, _, model, _ = _trained(spark, base_dir)
    return evaluation.feature_importance(m.coefficient_table(spark, model))


def holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out AUC, recall, precision and accuracy of a model fitted on the rest."""
    materialize = materializer(spark)
    facts = materialize(_facts(Tables(spark, base_dir)))
    return evaluation.holdout_evaluation(spark, facts, features.DEFAULT_CUTOFF, materialize)


def score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out scores in ten bands against how often those drugs were reported again."""
    materialize = materializer(spark)
    facts = materialize(_facts(Tables(spark, base_dir)))
    held = materialize(evaluation.holdout_scores(facts, features.DEFAULT_CUTOFF, materialize))
    return evaluation.score_calibration(held)


def tune_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated and held-out area for each regularisation strength, and the one to choose."""
    return evaluation.tune_risk_model(spark, training_set(spark, base_dir), materializer(spark))


def rolling_cutoff_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out evaluation repeated at yearly cutoffs 2019 to 2024."""
    materialize = materializer(spark)
    facts = materialize(_facts(Tables(spark, base_dir)))
    return evaluation.rolling_cutoff_backtest(spark, facts, materialize=materialize)


# Risk explorer ---------------------------------------------------------------------------

def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written score table of a fresh training and scoring run."""
    return risk_scores(spark, base_dir)


def _drugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The drugs that get a score, with their names and classes, without fitting a model."""
    materialize = materializer(spark)
    facts = materialize(_facts(Tables(spark, base_dir)))
    return features.drug_features(facts, features.top_classes(facts), materialize)


def risk_explorer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The explorer's full result table with no filter set, sorted by risk."""
    return explorer.risk_explorer(spark, _scores(spark, base_dir))


def risk_explorer_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The explorer's result table for brands with an 'a' before an 'o', at 50 percent risk or more."""
    return explorer.risk_explorer(spark, _scores(spark, base_dir), search="a.*o", min_risk=50)


def explorer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the explorer with no filter set."""
    return explorer.explorer_summary(explorer.filter_scores(spark, _scores(spark, base_dir)))


def explorer_top_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The explorer's fifteen highest-risk drugs with no filter set."""
    return explorer.explorer_top_risk(explorer.filter_scores(spark, _scores(spark, base_dir)))


def distinct_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """'All' and every therapeutic class of the scored drugs."""
    return explorer.distinct_classes(_drugs(spark, base_dir))


def class_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class: scored drugs, mean rounded risk, high-risk count and top drug."""
    return explorer.class_risk_profile(_scores(spark, base_dir))


def answer_explorer_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers every logged explorer request in one batch and writes the answers."""
    t = Tables(spark, base_dir)
    answers = explorer.answer_explorer_requests(t.requests, _scores(spark, base_dir))
    folder = run_folder(spark, "explorer-answers")
    write_parquet(answers, folder, "explorer answers")
    return spark.read.parquet(folder)


def explorer_request_top_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen highest-risk drugs that every logged explorer request showed."""
    t = Tables(spark, base_dir)
    return explorer.explorer_request_top_risk(t.requests, _scores(spark, base_dir))


def search_request_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How logged search texts behave: invalid, empty, no match or match."""
    t = Tables(spark, base_dir)
    return explorer.search_request_quality(t.requests, _drugs(spark, base_dir))


# Analyses ---------------------------------------------------------------------------------

def _combined(t: Tables, columns: list[str] | None = None) -> DataFrame:
    return combined.combined_dataset(t.reports, t.products, t.ingredients, columns)


def repeat_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of drugs with a shortage report that had more than one."""
    return insights.repeat_rate(_combined(Tables(spark, base_dir), ["type"]))


def reports_by_manufacturer_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortage reports per manufacturer-count band of the primary ingredient."""
    return insights.reports_by_manufacturer_band(spark, _combined(Tables(spark, base_dir), ["type"]))


def seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated shortage reports per calendar month."""
    return insights.seasonality(spark, _facts(Tables(spark, base_dir)))


def class_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class shares of shortage reports against shares of reported drugs."""
    return insights.class_share(_combined(Tables(spark, base_dir), ["type", "atc_description"]))


def reports_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated reports and drugs per start year and report type."""
    return insights.reports_per_year(_facts(Tables(spark, base_dir)))


def monthly_report_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free monthly report and drug counts."""
    return insights.monthly_report_series(_facts(Tables(spark, base_dir)))


def reason_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated reports per year, type and shortage reason."""
    return insights.reason_breakdown(_facts(Tables(spark, base_dir), FEATURE_INPUTS + ["shortage_reason"]))


def company_report_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reporting company: report counts by type, tier 3, drugs and share."""
    return insights.company_report_counts(
        _combined(Tables(spark, base_dir), ["company_name", "type", "tier_3"]))


def ingredient_shortage_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per primary ingredient: shortage reports, drugs and manufacturer count."""
    t = Tables(spark, base_dir)
    return insights.ingredient_shortage_exposure(
        _combined(t, ["type"]), catalogue.manufacturer_counts(t.ingredients, t.products))


def shortage_recurrence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between consecutive shortage starts of each drug."""
    return insights.shortage_recurrence_gaps(_facts(Tables(spark, base_dir)), materializer(spark))


def tier3_share_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class, the share of flagged reports that are tier 3."""
    return insights.tier3_share_by_class(_combined(Tables(spark, base_dir), ["atc_description", "tier_3"]))


def label_rate_by_history_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurrence after the cutoff by prior shortage count band."""
    return insights.label_rate_by_history_band(spark, training_set(spark, base_dir))


def label_rate_by_manufacturer_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurrence after the cutoff by manufacturer-count band."""
    return insights.label_rate_by_manufacturer_band(spark, training_set(spark, base_dir))


def label_rate_by_class_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurrence after the cutoff per class bucket."""
    return insights.label_rate_by_class_bucket(training_set(spark, base_dir))


def _spans_input(t: Tables) -> DataFrame:
    return reports.current_reports(t.reports, START_INPUTS + ["din", "type", "actual_end_date", "updated_date"])


def open_shortages_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortages open and drugs short at the start of every month."""
    return supply.open_shortages_by_month(materializer(spark)(_spans_input(Tables(spark, base_dir))))


def shortage_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unbroken periods in which each drug was short."""
    return supply.shortage_periods(materializer(spark)(_spans_input(Tables(spark, base_dir))))


def shortage_duration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class, the estimated share of shortages that last longer than a number of days."""
    current = reports.current_reports(Tables(spark, base_dir).reports, START_INPUTS + [
        "din", "type", "atc_description", "actual_end_date", "updated_date"])
    return supply.shortage_duration_curve(materializer(spark)(current))


def shortage_alternatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every drug now short, available drugs with the same ingredients and their companies."""
    t = Tables(spark, base_dir)
    return supply.shortage_alternatives(_combined(t, ["type", "status"]), t.products, t.ingredients)


def shortage_notice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, how many days before its start a shortage is filed."""
    t = Tables(spark, base_dir)
    return supply.shortage_notice(_spans_input(t), t.filings)


# Landed pages --------------------------------------------------------------------------------

def flatten_report_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered record with its page and position, copies kept."""
    return pages.flatten_report_pages(Tables(spark, base_dir).pages)


def audit_report_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered records against the counters the server declared."""
    return pages.audit_report_pages(Tables(spark, base_dir).pages)


def ingest_report_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the refresh: writes the landed report table and the page audit."""
    t = Tables(spark, base_dir)
    folder = run_folder(spark, "landed-reports")
    write_parquet(pages.ingest_report_pages(t.pages), f"{folder}/reports", "landed reports")
    write_parquet(pages.audit_report_pages(t.pages), f"{folder}/audit", "page audit")
    return spark.read.parquet(f"{folder}/reports")


def merge_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts the refresh into the export and writes the merged report table."""
    t = Tables(spark, base_dir)
    merged = pages.merge_report_refresh(pages.parsed_export(t.reports), pages.ingest_report_pages(t.pages))
    folder = run_folder(spark, "merged-reports")
    write_parquet(merged, folder, "merged reports")
    return spark.read.parquet(folder)


def report_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each refreshed report id classified new, revised or unchanged."""
    t = Tables(spark, base_dir)
    return pages.report_changes(pages.parsed_export(t.reports), pages.ingest_report_pages(t.pages))


def combined_from_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched report table from raw JSON downloads, by way of CSV exchange files.

    ``base_dir`` holds the folders ``report_pages`` (one page per file), ``drug_products`` and
    ``active_ingredients`` (an array of numbered records per file). Files that are cut off or
    otherwise broken add no row and are listed in a table next to the result.
    """
    configure(spark)
    folder = run_folder(spark, "landed-files")
    landing.set_aside_unreadable(spark, base_dir, f"{folder}/unreadable")
    landing.files_to_csv(spark, base_dir, f"{folder}/csv")
    write_parquet(landing.combined_from_csv(spark, f"{folder}/csv"), f"{folder}/combined", "combined reports")
    return spark.read.parquet(f"{folder}/combined")


# Files and counts ------------------------------------------------------------------------------

def reports_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the report export as headed CSV and reads it back by header name."""
    t = Tables(spark, base_dir)
    folder = run_folder(spark, "reports-csv")
    csv_files.write_csv(t.reports, folder)
    return csv_files.read_csv(spark, folder, schemas.SHORTAGE_REPORTS)


def export_scores_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the sorted score table as headed CSV, the explorer's file, and reads it back."""
    scores = _scores(spark, base_dir)
    folder = run_folder(spark, "scores-csv")
    csv_files.write_csv(scores.select(*m.SCORE_COLUMNS, "rank"), folder, sort_by=["rank"], drop=["rank"])
    return csv_files.read_csv(spark, folder, m.SCORE_SCHEMA)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every input table and of the main outputs."""
    t = Tables(spark, base_dir)
    return files.table_row_counts(spark, t)


# Approximate aggregates --------------------------------------------------------------------------

def approx_distinct_drugs_by_class_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports and sketch-estimated distinct drugs per class and year."""
    return approx.approx_distinct_drugs_by_class_year(_facts(Tables(spark, base_dir)))


def approx_manufacturer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-estimated distinct manufacturers per ingredient name."""
    t = Tables(spark, base_dir)
    return approx.approx_manufacturer_counts(t.ingredients, t.products)


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of the drug risk scores."""
    return approx.approx_score_quantiles(_scores(spark, base_dir))


def approx_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out ROC area from 10,000 score bins."""
    materialize = materializer(spark)
    facts = materialize(_facts(Tables(spark, base_dir)))
    held = evaluation.holdout_scores(facts, features.DEFAULT_CUTOFF, materialize)
    return approx.approx_auc_binned(held)


def approx_top_ingredients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty primary ingredients with the most shortage reports."""
    return approx.approx_top_ingredients(_combined(Tables(spark, base_dir), ["type"]))


def approx_feature_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate medians of the two imputed features before filling."""
    materialize = materializer(spark)
    facts = materialize(_facts(Tables(spark, base_dir)))
    raw = features.raw_drug_features(facts, features.top_classes(facts), materialize)
    return approx.approx_feature_medians(raw)


# Streams -------------------------------------------------------------------------------------

def _table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_report_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams landed pages into the report table, one current row per report id."""
    Tables(spark, base_dir)
    return refresh.stream_report_pages(spark, _table_path(base_dir, "report_pages"),
                                       run_folder(spark, "stream-report-pages"))


def stream_page_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keeps the download audit current while pages stream in."""
    Tables(spark, base_dir)
    return refresh.stream_page_audit(spark, _table_path(base_dir, "report_pages"),
                                     run_folder(spark, "stream-page-audit"))


def stream_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report counts per start month and type, maintained as pages stream in."""
    Tables(spark, base_dir)
    return refresh.stream_monthly_counts(spark, _table_path(base_dir, "report_pages"),
                                         run_folder(spark, "stream-monthly-counts"))


def stream_first_report_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per drug at its first report, reading the export as a stream."""
    Tables(spark, base_dir)
    return refresh.stream_first_report_alerts(spark, _table_path(base_dir, "shortage_reports"),
                                              run_folder(spark, "stream-first-alerts"))


def stream_rescore_drugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trains and saves the model, then keeps scores current as refresh pages stream in."""
    t = Tables(spark, base_dir)
    _, _, _, model, _ = _trained(spark, base_dir)
    model_path = run_folder(spark, "risk-model")
    m.save_model(model, model_path, spark)
    return refresh.stream_rescore_drugs(
        spark, _table_path(base_dir, "report_pages"), t.reports, t.products, t.ingredients,
        model_path, run_folder(spark, "stream-rescore"))


def reference_parity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score file under the legacy data-handling rules, for comparison with older outputs."""
    t = Tables(spark, base_dir)
    return parity.reference_parity_scores(t.reports, t.products, t.ingredients,
                                          materialize=materializer(spark))
