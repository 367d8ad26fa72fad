"""Study constants and column roles.

The analyses are parameterised by a :class:`StudyConfig` (windows, limits,
site labels) and by a :class:`PanelSpec` that names the columns playing the
participant, trial, condition, time and look roles.  Defaults are the values
used by the two-site word-recognition study this package was built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class StudyConfig:
    # Site labels and the study whose recordings are analysed.
    tracker_site: str = "Lakeside"
    coded_site: str = "Hillcrest"
    study_group: str = "LexSwitch"
    # Target noun onset inside a test clip, in ms from clip start.
    noun_onset_ms: int = 3000
    # Looking-time analysis window, noun-locked, [start, end) in ms.
    window_start_ms: int = 400
    window_end_ms: int = 2000
    # Largest share of lost samples a usable trial may have.
    max_trackloss: float = 0.469
    # Usable trials a child needs in every condition.
    min_trials: int = 2
    conditions: tuple = ("Single", "Mixed")
    # Growth-curve bin width in ms.
    bin_ms: int = 100
    # Chance level for the above-chance tests.
    chance: float = 0.5
    # Pupil pipeline: samples kept from 200 ms before article onset up to
    # 5000 ms into the clip; baseline is the pre-article part.
    pupil_pre_ms: int = 200
    pupil_stop_ms: int = 5000
    smooth_degree: int = 11
    # Pupil analysis windows.
    article_stop_ms: int = 2000
    noun_stop_ms: int = 4998
    window_ms: int = 200
    # Span of the time blocks used to split long recordings for ordered
    # (run numbering) computations; about 3600 samples at 60 Hz.
    block_ms: int = 60_000


@dataclass(frozen=True)
class PanelSpec:
    """Column roles of a gaze panel (participant x trial x time)."""

    participant: str = "study_id"
    trial: str = "trial_unique"
    condition: str = "trial_type"
    time: str = "time_from_zero"
    lost: str = "lost"
    # (AOI label, boolean hit column) pairs.
    aois: tuple = (("target_look", "target_hit"), ("distractor_look", "distractor_hit"))
    # Columns carried with each participant (functionally dependent on it).
    participant_cols: tuple = field(default_factory=tuple)
    # Columns carried with each trial (functionally dependent on it).
    trial_cols: tuple = field(default_factory=tuple)


DEFAULT = StudyConfig()

COVARIATES = ("study_lang_dom", "edu_years", "vocab_total", "lang_mix")

GAZE_SPEC = PanelSpec(
    participant_cols=("testing_location",) + COVARIATES,
    trial_cols=("trial_number", "trial_number_type"),
)
