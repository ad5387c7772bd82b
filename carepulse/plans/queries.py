"""Ready-to-run jobs: each takes a Spark session and the folder of landed tables.

Every job returns a DataFrame built from ``Layers`` over the folder, so it
reads the whole landed tables and its work grows with them; the caller
decides whether to collect, show or write the result. Jobs that need the
admissions in several places write their cells once and go on from there.
``scope`` chooses the state, year and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import areas, bronze, coverage, demand, flows, history, models, occupancy, relief, reports, silver, stats
from carepulse.operators.bronze import ALL_TIME, DEFAULT_SCOPE, YEAR_SCOPE, Scope
from carepulse.plans.layers import Layers
from carepulse.sources import registry, sheets
from carepulse.sources.tables import read_table, stored

# ---------------------------------------------------------------- bronze


def ingest_admissions(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Scoped admission records of the state's RD files, text unchanged; fails when no RD file landed."""
    layers = Layers(spark, root, scope)
    return bronze.ingest_admissions(layers.raw_admissions, layers.scope)


def ingest_beds(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The state's bed snapshots for the scoped months."""
    return Layers(spark, root, scope).bronze_beds


def admission_file_families(spark: SparkSession, root: str) -> DataFrame:
    """File families among the landed admission files and which one is kept."""
    return bronze.admission_file_families(read_table(spark, root, "raw_admissions"))


def period_coverage(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Which of the expected competence months arrived in the admission landing."""
    layers = Layers(spark, root, scope)
    return bronze.period_coverage(layers.bronze_admissions, layers.scope)


def registry_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every landed registry page, flattened."""
    return registry.flatten_pages(read_table(spark, root, "registry_pages"))


def ingest_registry(spark: SparkSession, root: str) -> DataFrame:
    """The state's facility records of each registry crawl after the page walk."""
    return registry.ingest_registry(read_table(spark, root, "registry_pages"))


def facility_registry(spark: SparkSession, root: str) -> DataFrame:
    """The landed registry records under the silver column names."""
    return registry.facility_registry(ingest_registry(spark, root))


def registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each facility's registry entry over all crawls."""
    records = history.dated_records(read_table(spark, root, "registry_pages"))
    return history.registry_versions(records).select(*history.HISTORY_COLUMNS)


def registry_capacity_match(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Facilities of the bed snapshots matched to the registry, with the share of beds that have inpatient care or surgery."""
    return coverage.registry_capacity_match(Layers(spark, root, scope).capacity, facility_registry(spark, root))


def sheet_layout(spark: SparkSession, root: str) -> DataFrame:
    """Header row and field positions of every population sheet."""
    return sheets.sheet_layout(read_table(spark, root, "population_sheets"))


def build_population(spark: SparkSession, root: str) -> DataFrame:
    """The state's municipality population table cleaned from the sheets."""
    return sheets.build_population(read_table(spark, root, "population_sheets"))


def admission_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows failing each parsing and validity rule, and rows kept."""
    return silver.quality_report(read_table(spark, root, "raw_admissions"))


# ---------------------------------------------------------------- silver


def silver_admissions(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Typed and validated admissions, one row per valid admission."""
    return Layers(spark, root, scope).admissions


def diagnosis_chapters(spark: SparkSession, root: str) -> DataFrame:
    """Every principal diagnosis text seen, its chapter and its row count."""
    return silver.diagnosis_chapters(read_table(spark, root, "raw_admissions"))


def facility_capacity(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each facility's bed counts averaged over the scoped months."""
    return Layers(spark, root, scope).capacity


def facility_municipality(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The facility-to-municipality bridge seen in the admissions."""
    return Layers(spark, root, scope).bridge


def directory_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct 6-digit municipality codes and names of the national directory."""
    return Layers(spark, root).directory_codes


# ---------------------------------------------------------------- gold


def monthly_seasonality(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions, mean stay and amounts per competence month."""
    return Layers(spark, root, scope).seasonality


def municipality_volume(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admission volume per treating municipality."""
    return Layers(spark, root, scope).volume


def municipality_capacity(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Facility beds summed into the municipalities where they treat patients."""
    return Layers(spark, root, scope).municipality_capacity


def capacity_indicator(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions per bed and public-bed share per treating municipality."""
    return Layers(spark, root, scope, keep_cells=True).indicator


def chapter_summary(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions, mean stay and mean amount per diagnosis chapter."""
    return Layers(spark, root, scope).chapter_summary


def chapter_by_municipality(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions per chapter and treating municipality, with population names."""
    return Layers(spark, root, scope).by_municipality


def chapter_by_month(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions per chapter and competence month."""
    return Layers(spark, root, scope).by_month


def dominant_chapter(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The leading chapter of each treating municipality and its share."""
    return Layers(spark, root, scope).dominant


def extended_indicator(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Pressure, dominant cause and admissions per 1,000 residents per municipality."""
    return Layers(spark, root, scope, keep_cells=True).extended


def extended_indicator_no_population(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The flagship table as built without a population table."""
    return Layers(spark, root, scope, with_population=False, keep_cells=True).extended


def model_base(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Flagship rows of municipalities with bed capacity."""
    return Layers(spark, root, scope, keep_cells=True).model_base


def facility_pressure(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions per bed for every facility with beds."""
    return Layers(spark, root, scope).facility_pressure


# ---------------------------------------------------------------- statistics


def stay_distribution(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Extremes, approximate quantiles and long stays of all valid admissions."""
    return stats.stay_distribution(Layers(spark, root, scope).admissions)


def stay_quantiles_exact(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Exact length-of-stay quantiles of all valid admissions."""
    return stats.stay_quantiles_exact(Layers(spark, root, scope).admissions)


def long_stay_count(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Valid admissions and those staying more than 90 days."""
    return stats.long_stay_count(Layers(spark, root, scope).admissions)


def chapter_stay_quantiles(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Approximate median and 90th percentile of stay per chapter, with exact counts."""
    return stats.chapter_stay_quantiles(Layers(spark, root, scope).admissions)


# ---------------------------------------------------------------- flows


def residence_flow(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions per (home municipality, treating municipality) pair."""
    return flows.residence_flow(Layers(spark, root, scope).admissions)


def municipality_inflow(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per treating municipality, how many of its patients live elsewhere."""
    return flows.municipality_inflow(flows.residence_flow(Layers(spark, root, scope).admissions))


def service_areas(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Municipalities grouped by where their residents are treated, with each area's demand and beds."""
    layers = Layers(spark, root, scope)
    flow = stored(areas.treatment_flow(layers.admissions), "treatment-flow")
    return areas.service_areas(flow, stored(areas.municipality_areas(flow), "municipality-areas"), layers.capacity, layers.bridge)


def stay_date_consistency(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per landed file, valid admissions whose stay disagrees with their dates."""
    layers = Layers(spark, root, scope)
    return flows.stay_date_consistency(bronze.scope_admissions(layers.raw_admissions, layers.scope))


# ---------------------------------------------------------------- demand and relief


def resubmission_report(spark: SparkSession, root: str, scope: Scope = ALL_TIME) -> DataFrame:
    """Per month, the authorisations that appear again with another amount."""
    landed = bronze.scope_admissions(read_table(spark, root, "raw_admissions"), scope)
    return demand.resubmission_report(silver.silver_admissions(landed, ("N_AIH",)))


def demand_growth(spark: SparkSession, root: str, scope: Scope = YEAR_SCOPE) -> DataFrame:
    """Monthly trend of admissions per municipality and chapter, and per municipality."""
    return demand.demand_growth(Layers(spark, root, scope, keep_cells=True).cells)


def avoidable_admissions(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions that primary care could avoid, per home municipality."""
    layers = Layers(spark, root, scope)
    return demand.avoidable_admissions(layers.admissions, layers.population)


def case_mix_stay(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Bed days of each facility against those expected for its patients."""
    return demand.case_mix_stay(Layers(spark, root, scope).admissions)


def readmissions(spark: SparkSession, root: str, scope: Scope = ALL_TIME) -> DataFrame:
    """Share of each facility's patients who are admitted again within 30 days."""
    landed = bronze.scope_admissions(read_table(spark, root, "raw_admissions"), scope)
    return occupancy.readmissions(silver.silver_admissions(landed, ("N_AIH", "NASC", "SEXO", "CEP", "MORTE")))


def bed_occupancy(spark: SparkSession, root: str, scope: Scope = YEAR_SCOPE) -> DataFrame:
    """Patient days, peak and occupancy of each facility's beds per month of the year."""
    landed = bronze.state_files(read_table(spark, root, "raw_admissions"), scope)
    stays = silver.typed_admissions(landed, ("N_AIH",))
    return occupancy.bed_occupancy(stays, Layers(spark, root, scope).bronze_beds, int(scope.year))


def relief_facilities(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """For each facility with beds, the nearest ones under lower pressure."""
    places = relief.facility_places(registry_flatten(spark, root))
    return relief.relief_facilities(facility_pressure(spark, root, scope), places)


# ---------------------------------------------------------------- reports


def month_totals(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions per calendar month across chapters and years."""
    return reports.month_totals(Layers(spark, root, scope).by_month)


def chapter_month_pivot(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The ten largest chapters by scoped month."""
    layers = Layers(spark, root, scope, keep_cells=True)
    return reports.chapter_month_pivot(layers.chapter_summary, layers.by_month, list(layers.scope.months))


def population_join_coverage(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """How many flagship municipalities found a population row."""
    return reports.population_join_coverage(Layers(spark, root, scope, keep_cells=True).extended)


def pressure_ranking(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Every municipality ranked by admissions per bed."""
    return reports.pressure_ranking(Layers(spark, root, scope, keep_cells=True).indicator)


def top_pressure(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The 15 municipalities with the most admissions per bed."""
    return reports.top_pressure(Layers(spark, root, scope, keep_cells=True).indicator)


def top_chapters(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The ten chapters with the most admissions."""
    return reports.top_chapters(Layers(spark, root, scope).chapter_summary)


def longest_stay_chapters(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The ten chapters with the longest mean stay."""
    return reports.longest_stay_chapters(Layers(spark, root, scope).chapter_summary)


def longest_stay_municipalities(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The 15 municipalities with the longest mean stay among those with 30 admissions or more."""
    return reports.longest_stay_municipalities(Layers(spark, root, scope, keep_cells=True).indicator)


def chapter_concentration(
    spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE, chapter: str | None = None
) -> DataFrame:
    """The eight municipalities with the most admissions of a chapter, by default the largest one."""
    layers = Layers(spark, root, scope, keep_cells=True)
    return reports.chapter_concentration(layers.chapter_summary, layers.by_municipality, chapter=chapter)


def top_per_capita(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The 15 municipalities with capacity and the most admissions per 1,000 residents."""
    return reports.top_per_capita(Layers(spark, root, scope, keep_cells=True).model_base)


def top_per_capita_served(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The ten municipalities with the most admissions per 1,000 residents, capacity or not."""
    layers = Layers(spark, root, scope, keep_cells=True)
    return reports.top_per_capita_served(layers.extended, read_table(spark, root, "population"))


def pressure_detail(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The 15 most pressured municipalities with their dominant cause and mean stay."""
    return reports.pressure_detail(Layers(spark, root, scope, keep_cells=True).extended)


def top_cells(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The five largest chapter-by-municipality cells."""
    return reports.top_cells(Layers(spark, root, scope).by_municipality)


def top_municipality_per_chapter(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The leading municipality of each of the five largest chapters."""
    layers = Layers(spark, root, scope, keep_cells=True)
    return reports.top_municipality_per_chapter(layers.chapter_summary, layers.by_municipality)


def public_share_ranking(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Every municipality ranked by the public share of its beds."""
    return reports.public_share_ranking(Layers(spark, root, scope, keep_cells=True).indicator)


def municipality_card(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The look-up card of every named municipality."""
    return reports.municipality_card(Layers(spark, root, scope, keep_cells=True).extended)


def capacity_report(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Capacity indicators of every municipality in the national directory."""
    layers = Layers(spark, root, scope, keep_cells=True)
    return reports.capacity_report(layers.extended, layers.directory_codes)


def chapter_report(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions and mean stay per chapter, largest first."""
    return reports.chapter_report(Layers(spark, root, scope).chapter_summary)


def chapter_month_report(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions per chapter and month, by month then chapter."""
    return reports.chapter_month_report(Layers(spark, root, scope).by_month)


def chapter_geography_report(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Admissions per chapter and municipality with directory names."""
    layers = Layers(spark, root, scope)
    return reports.chapter_geography_report(layers.by_municipality, layers.directory_codes)


def municipality_labels(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """A readable label for every municipality of the flagship table."""
    layers = Layers(spark, root, scope, keep_cells=True)
    return reports.municipality_labels(layers.extended, layers.directory_codes)


def distinct_chapters(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The sorted chapters present."""
    return reports.distinct_chapters(Layers(spark, root, scope).chapter_summary)


def distinct_municipality_names(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The sorted municipality names of the flagship table."""
    return reports.distinct_municipality_names(Layers(spark, root, scope, keep_cells=True).extended)


def seasonality_display(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The seasonality table with month names and grouped counts."""
    return reports.seasonality_display(Layers(spark, root, scope).seasonality)


def chapter_month_selection(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Heat-map cells of every chapter by month."""
    return reports.chapter_month_selection(Layers(spark, root, scope).by_month)


def preview_rows(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Five rows of the flagship table."""
    return reports.preview_rows(Layers(spark, root, scope, keep_cells=True).extended)


# ---------------------------------------------------------------- models


def standardize_features(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """z-scores of the municipality clustering features."""
    return models.standardize_features(stored(Layers(spark, root, scope, keep_cells=True).extended, "extended"))


def cluster_municipalities(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Pressure profiles of the municipalities."""
    return models.cluster_municipalities(stored(Layers(spark, root, scope, keep_cells=True).extended, "extended"))


def cluster_facilities(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Pressure profiles of the facilities with beds."""
    return models.cluster_facilities(Layers(spark, root, scope).facility_pressure)


def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Members and mean features of each municipality profile."""
    return models.profile_summary(cluster_municipalities(spark, root))


def transfer_candidates(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Municipalities to send patients from and to receive them."""
    extended = stored(Layers(spark, root, scope, keep_cells=True).extended, "extended")
    return models.transfer_candidates(models.cluster_municipalities(extended), extended)


def profile_members(spark: SparkSession, root: str, text: str = "ociosa", scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Municipalities of the profiles whose label matches ``text``."""
    extended = stored(Layers(spark, root, scope, keep_cells=True).extended, "extended")
    return models.profile_members(models.cluster_municipalities(extended), extended, text)


def holdout_split(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Seeded 80/20 training and test sides of the complete municipality rows."""
    return models.holdout_split(stored(Layers(spark, root, scope, keep_cells=True).model_base, "model-base"))


def target_correlation(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Pearson correlation of each explanatory feature with pressure."""
    return models.target_correlation(stored(Layers(spark, root, scope, keep_cells=True).model_base, "model-base"))


def explain_pressure(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Random-forest importance and direction of each feature of pressure."""
    return models.explain_pressure(stored(Layers(spark, root, scope, keep_cells=True).model_base, "model-base"))


def pressure_predictions(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Predicted against actual pressure of the held-out municipalities."""
    return models.pressure_predictions(stored(Layers(spark, root, scope, keep_cells=True).model_base, "model-base"))


def pressure_model_metrics(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """R squared and mean absolute error of the pressure model."""
    return models.pressure_model_metrics(stored(Layers(spark, root, scope, keep_cells=True).model_base, "model-base"))
