"""Fixed table schemas and label sets of the ticket store.

A store holds three tables: ``tickets`` (the cleaned tickets experiments read),
``triage_results`` (the prediction log) and ``completions`` (raw model
responses, one row per call). Every reader applies these schemas explicitly so
that older stores, missing columns and empty tables read the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Label sets the prompts ask the model to choose from. Nothing enforces them on
# stored predictions; they document the expected values.
CATEGORIES = (
    "Technical issue",
    "Refund request",
    "Cancellation request",
    "Billing inquiry",
    "Product inquiry",
)
PRIORITIES = ("Low", "Medium", "High", "Critical")
SENTIMENTS = ("Calm", "Confused", "Frustrated", "Angry", "Positive")

# The two prompt variants of an A/B experiment, and the ticket states.
VARIANTS = ("zero_shot", "few_shot")
STATUSES = ("pending", "processed")

# An experiment is identified by these three columns.
EXPERIMENT = ("provider", "model", "variant")
# A stored result is identified by its ticket and experiment.
RESULT_KEY = ("ticket_id", "provider", "model", "variant")

# The template slot that receives the ticket text.
TICKET_SLOT = "{{ticket_text}}"
# The raw export's product placeholder inside descriptions.
PRODUCT_PLACEHOLDER = "{product_purchased}"

TICKETS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("true_category", T.StringType()),
        T.StructField("true_priority", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# What jobs that score tickets add beside the ticket table.
TICKET_STATUS = T.StructType([T.StructField("id", T.LongType()), T.StructField("status", T.StringType())])

# The batches that a run has dealt its pending work into.
WORK_LISTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("variant", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("scored", T.ArrayType(T.StringType())),
    ]
)

TRIAGE_RESULTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("variant", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("pred_category", T.StringType()),
        T.StructField("pred_priority", T.StringType()),
        T.StructField("pred_sentiment", T.StringType()),
        T.StructField("draft_response", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("escalated", T.IntegerType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("prompt_tokens", T.LongType()),
        T.StructField("completion_tokens", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

COMPLETIONS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PROMPT_TEMPLATES = T.StructType(
    [
        T.StructField("variant", T.StringType()),
        T.StructField("template", T.StringType()),
    ]
)

COST_PROFILES = T.StructType(
    [
        T.StructField("profile", T.StringType()),
        T.StructField("prompt_per_1k", T.DoubleType()),
        T.StructField("completion_per_1k", T.DoubleType()),
    ]
)

# The cleaned four-column ticket record produced by ingest.
CLEAN_TICKET_COLUMNS = ("text", "true_category", "true_priority", "source")

# Required columns of the raw help-desk export, by exact name.
RAW_REQUIRED_COLUMNS = (
    "ticket_description",
    "product_purchased",
    "ticket_type",
    "ticket_priority",
    "ticket_channel",
)

STORE_SCHEMAS = {
    "tickets": TICKETS,
    "triage_results": TRIAGE_RESULTS,
    "completions": COMPLETIONS,
    "ticket_status": TICKET_STATUS,
    "work_lists": WORK_LISTS,
}
