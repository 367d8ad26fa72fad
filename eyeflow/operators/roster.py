"""Participant rosters of both sites: kept children, exclusions, language
dominance and covariates on one schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eyeflow.config import DEFAULT, StudyConfig
from eyeflow.functions.columns import nan_to_null, whole_number

ROSTER_COLUMNS = ("study_id", "testing_location", "study_language", "child_dom_lang", "study_lang_dom",
                  "gender", "age_years", "edu_years", "vocab_total", "vocab_dom", "vocab_non_dom",
                  "lang_mix", "ethnicity")


def tracker_kept(roster: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return roster.filter((F.col("keeper") == 1) & (F.col("study_group") == cfg.study_group))


def coded_kept(keepers: DataFrame) -> DataFrame:
    return keepers.filter(F.col("keeper") == "Y")


def tracker_site_roster(roster: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Kept tracker-site children.  Testing language and dominance are as
    recorded; unknown dominance counts as testing in the non-dominant
    language."""
    r = tracker_kept(roster, cfg)
    dom = F.col("child_dom_lang")
    return r.select(
        "study_id", F.lit(cfg.tracker_site).alias("testing_location"), "study_language", "child_dom_lang",
        F.when(F.col("study_language") == dom, "dom").otherwise("non").alias("study_lang_dom"),
        "gender", "age_years", "edu_years", "vocab_total",
        F.when(dom == "English", F.col("vocab_eng")).when(dom == "French", F.col("vocab_fr")).alias("vocab_dom"),
        F.when(dom == "English", F.col("vocab_fr")).when(dom == "French", F.col("vocab_eng")).alias("vocab_non_dom"),
        "lang_mix", "ethnicity")


def coded_site_roster(roster: DataFrame, keepers: DataFrame, comprehension: DataFrame,
                      cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Kept hand-coded-site children.

    Dominance: the language understood better wins, then the larger
    vocabulary; a full tie (or nothing known) leaves it unknown, and then
    whether testing was in the dominant language is unknown too.
    """
    kept = coded_kept(keepers).select("study_id")
    comp = comprehension.select(F.col("subj_id").alias("study_id"),
                                nan_to_null("comp_e").alias("comp_e"), nan_to_null("comp_s").alias("comp_s"))
    r = (roster.join(kept, "study_id", "left_semi").join(comp, "study_id", "left")
               .withColumn("v_e", whole_number("vocab_eng")).withColumn("v_s", whole_number("vocab_sp")))
    ce, cs, ve, vs = F.col("comp_e"), F.col("comp_s"), F.col("v_e"), F.col("v_s")
    dom = (F.when(ce > cs, "English").when(cs > ce, "Spanish")
            .when(ve > vs, "English").when(vs > ve, "Spanish"))
    lang = (F.when(F.col("order").startswith("E"), "English").when(F.col("order").startswith("F"), "French")
             .when(F.col("order").startswith("S"), "Spanish"))
    r = r.withColumn("child_dom_lang", dom).withColumn("study_language", lang)
    d = F.col("child_dom_lang")
    return r.select(
        "study_id", F.lit(cfg.coded_site).alias("testing_location"), "study_language", "child_dom_lang",
        F.when(d.isNull(), None).when(F.col("study_language") == d, "dom").otherwise("non").alias("study_lang_dom"),
        F.when(F.col("gender") == "F", "female").otherwise("male").alias("gender"),
        "age_years", "edu_years", (ve + vs).alias("vocab_total"),
        F.when(d == "English", ve).when(d == "Spanish", vs).alias("vocab_dom"),
        F.when(d == "English", vs).when(d == "Spanish", ve).alias("vocab_non_dom"),
        "lang_mix", "ethnicity")


def combined_roster(tracker_roster: DataFrame, coded_roster: DataFrame, keepers: DataFrame,
                    comprehension: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Kept children of both sites on one schema."""
    a = tracker_site_roster(tracker_roster, cfg)
    b = coded_site_roster(coded_roster, keepers, comprehension, cfg)
    return a.unionByName(b).select(*ROSTER_COLUMNS)


def exclusions(tracker_roster: DataFrame, keepers: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Excluded children by site and reason, plus both sites together
    (``all``).  A null reason is its own group."""
    a = (tracker_roster.filter((F.col("keeper") == 0) & (F.col("study_group") == cfg.study_group))
         .select(F.lit(cfg.tracker_site).alias("testing_location"), F.col("exclusion")))
    b = keepers.filter(F.col("keeper") == "N").select(F.lit(cfg.coded_site).alias("testing_location"),
                                                      F.col("reason").alias("exclusion"))
    per_site = a.unionByName(b).groupBy("testing_location", "exclusion").agg(F.count(F.lit(1)).alias("exclusion_n"))
    both = per_site.groupBy("exclusion").agg(F.sum("exclusion_n").alias("exclusion_n")) \
                   .select(F.lit("all").alias("testing_location"), "exclusion", "exclusion_n")
    return per_site.unionByName(both).withColumn("exclusion_n", F.col("exclusion_n").cast("long"))


def exposure_gap(tracker_roster: DataFrame, coded_roster: DataFrame, children: DataFrame,
                 cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Range of the absolute gap between the ages of first exposure to the two
    languages, per site, over ``children`` (study_id, testing_location);
    unknown ages and zero gaps are left out."""
    a = tracker_roster.select("study_id", F.lit(cfg.tracker_site).alias("testing_location"),
                              F.abs(F.col("aoa_en") - F.col("aoa_fr")).alias("gap"))
    b = coded_roster.select("study_id", F.lit(cfg.coded_site).alias("testing_location"),
                            F.abs(F.col("age_exp_e") - F.col("age_exp_s")).alias("gap"))
    g = a.unionByName(b).join(children.select("study_id", "testing_location"), ["study_id", "testing_location"],
                              "left_semi")
    g = g.filter(F.col("gap").isNotNull() & (F.col("gap") > 0))
    return g.groupBy("testing_location").agg(F.count(F.lit(1)).alias("n"), F.min("gap").cast("int").alias("min_gap"),
                                             F.max("gap").cast("int").alias("max_gap"))
