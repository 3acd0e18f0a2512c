"""Business rules shared by every job.

Everything that is a business constant (countries, thresholds, product name
lists, weekly pay bars, establishment sizes, cut-over dates) lives here so a
job never hard-codes it.  Dates that depend on "today" are always passed in as
``as_of``; nothing reads the clock.
"""

from __future__ import annotations

import datetime as _dt

# Snapshot date the replicated tables were taken on; the default "today".
DEFAULT_AS_OF = _dt.date(2026, 10, 15)

# First day of the reporting horizon: contracts signed earlier are history.
HORIZON_START = _dt.date(2024, 1, 1)

# The three operating countries, as written in place and timesheet rows.
COUNTRIES = ("Rwanda", "Uganda", "Kenya")
RWANDA, UGANDA, KENYA = COUNTRIES

# Contract stages that are not live business.
DEAD_STAGES = ("Closed Lost", "Houses meet criteria")
LOST_STAGE = "Closed Lost"

# Record type of contracts built by outside contractors.
CONTRACTOR_TYPE = "Contractor"

# Contract types that are demonstrations, not sales.
DEMO_TYPES = ("Demonstration", "Demonstrations Floor")

# Product text that classifies as Repair when it matches exactly.
REPAIR_NAMES = ("Rescreed", "Masking", "Recompacting", "Premium Redo")

# Legacy product names that classify as Floor when they match exactly.
FLOOR_NAMES = (
    "Ubudehe 1 Subsidy",
    "Ishema",
    "Cluster",
    "Damarara",
    "Franchise",
    "Free LOMA Full",
    "Free LOMA Partial",
    "Kwigira",
    "Loan contract",
    "LOMA Full Service",
    "LOMA Partial Service",
    "Pro Bono",
    "Subcontract - Free LOMA Full",
    "Subcontract - Free LOMA Partial",
    "Subcontract - LOMA Full",
    "Subcontract - LOMA Partial",
    "Subcontract Institutional - Full LOMA",
    "Subcontract Institutional - Partial LOMA",
)

# Product classes in the order the classifier tests them.
PRODUCT_CLASSES = ("Unknown", "Repair", "Paint", "Plaster", "Floor", "House", "Other")

# Equivalent-area weights: a floor square metre counts 1.0, any other 0.333.
FLOOR_WEIGHT = 1.0
OTHER_WEIGHT = 0.333

# Weekly approved-pay bar a mason must reach to count as productive, in local currency.
WEEKLY_PAY_BAR = {"Rwanda": 25000.0, "Uganda": 62500.0, "Kenya": 2500.0}

# Sales targets are builds times this factor (a share of sales never gets built).
SALES_FACTOR = 1.3

# Sales officers a unit is staffed for: Rwandan territory, Ugandan and Kenyan branch.
CSO_ESTABLISHMENT = {"Rwanda": 5.0, "Uganda": 9.0, "Kenya": 7.0}

# Builds one productive mason is expected to finish in a month outside Rwanda.
BRANCH_BUILDS_PER_MASON = 4.0

# Average number of weeks in a month, used to turn monthly targets weekly.
WEEKS_PER_MONTH = 4.33

# Staff positions that are sales officers.
CSO_POSITIONS = ("CSO", "Customer Sales Officer")

# QA decisions.
PASS = "Pass"
NOT_READY = "Not Ready for Evaluation"
REWORK_DECISIONS = ("Failed", "Redo", "Repair minor issues")

# QA stages whose first check decides first-pass quality, by record type name prefix.
FIRST_PASS_STAGES = ("Compaction", "Screed", "Prior Paint")

# QA record types that show wall building has begun.
PLASTER_EVALUATIONS = ("Prior Paint Evaluation", "Mud plaster evaluation", "Final plaster evaluation")

# Evaluator text that marks a QA officer's check (lower-case substrings), and the excluded team.
QA_EVALUATOR_WORDS = ("quality", "qa", "auditor")
QA_EXCLUDED_WORD = "r&d"
TERRITORY_LEAD_WORD = "territory lead"

# Look-back windows in days.
ON_SITE_DAYS = 90
BACKLOG_DAYS = 365

# Territory-target reallocation defaults: recipients get these shares of the pooled targets.
DEFAULT_REALLOCATION_SHARES = (0.25, 0.5, 0.25)
DEFAULT_REALLOCATION_SINCE = _dt.date(2026, 9, 1)

# Manager group names decided by the majority region of their territories.
EAST_REGION, SOUTH_REGION = "East Rwanda", "South Rwanda"
EAST_GROUP, SOUTH_GROUP = "East and North", "South and West"

# The crew account that builds many jobs; a known hot key.
CREW_ACCOUNT = "003000000000000"

# Year from which signed-but-uncollected contracts count as the current collection cohort.
COHORT_YEAR = 2026

# What each journey stage means, in board order.
JOURNEY_STAGE_LABELS = {
    "O": "no contract yet",
    "A": "paying, earlier cohort",
    "B": "paying, current cohort",
    "C": "paid enough, materials not confirmed",
    "D": "paid enough, materials ready",
    "F": "work begun",
    "G": "compaction to be redone",
    "H": "screed or plaster in work",
    "I": "screed or wall check to be redone",
    "J": "checks passed, finish to be delivered",
    "K": "finish delivered",
    "L": "done",
    "M": "repair open",
    "N": "repair done",
    "P": "passed, completion not recorded",
    "Q": "lost",
}

# The four steps a territory lead follows, by stage code.
TL_SIMPLE_BUCKETS = {
    **dict.fromkeys("AB", "paying"),
    **dict.fromkeys("CD", "to start"),
    **dict.fromkeys("FGHIJ", "in work"),
    "K": "to inspect",
}

# Board buckets by number, in board order.
APP_BUCKET_LABELS = {
    1: "earlier cohorts, paying",
    2: "earlier cohorts, to complete",
    3: "paying",
    4: "waiting for materials",
    5: "ready to start",
    6: "in work",
    7: "to inspect",
    8: "done",
}

# Stage class by stage code.
STAGE_CLASSES = {
    "L": "terminal", "N": "terminal", "P": "terminal", "Q": "terminal",
    "M": "repairs", "J": "finishing", "K": "finishing",
    "F": "building", "G": "building", "H": "building", "I": "building",
    "C": "ready_to_build", "D": "ready_to_build", "B": "collecting", "A": "backlog", "O": "promised",
}

# Queue that owns the next action, by stage code.
QUEUE_OWNERS = {
    "B": "DOL", "A": "DOL_campaign", "C": "branch_ops", "D": "branch_ops", "G": "QA", "I": "QA",
    "F": "TL", "H": "TL", "J": "TL", "K": "TL", "M": "TL",
}

# Data-cleanup findings of the journey board, in the order they are tested.
CLEANUP_REASONS = (
    "signing lies ahead",
    "neither product nor price",
    "completion lies ahead",
    "completion before signing",
    "completion before start",
    "passed without completion date",
    "completion without contract",
    "completion without final check",
    "completion with money owed",
)
