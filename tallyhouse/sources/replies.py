"""Simulate delivery by replaying the accounting service's recorded replies."""

from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.schemas import PAYER_KEY
from tallyhouse.sources.gateways import (
    DELIVERED,
    ITEM_PAGE,
    PENDING,
    REFUSAL_STATUS_CODES,
    REFUSED,
)

_REPLY_KEY = ("kind", *PAYER_KEY)


@dataclass(frozen=True)
class RecordedReplies:
    """Recorded service ``replies`` for each document kind and payer, ordered by ``reply_id``.

    Requests are retried after throttling or connection errors, so the outcome is determined by the
    next terminal reply (accepted or refused). A request with no terminal reply stays pending.
    """

    replies: DataFrame

    def receipts(
        self, documents_df: DataFrame, previous_receipts_df: DataFrame
    ) -> DataFrame:
        """Return one receipt per document, skipping replies used by ``previous_receipts_df``.

        Documents with the same kind and payer are matched to successive replies in key order.
        Additional item pages of an accepted invoice don't need a reply.
        """
        is_accepted = F.col("status_code") == int(HTTPStatus.CREATED)
        terminal_df = self.replies.filter(
            is_accepted | F.col("status_code").isin(*map(int, REFUSAL_STATUS_CODES))
        )
        unused_df = terminal_df.join(
            previous_receipts_df.select("reply_id").dropna(), "reply_id", "left_anti"
        )
        reply = F.struct(
            "reply_id",
            F.when(is_accepted, DELIVERED).otherwise(REFUSED).alias("status"),
            F.when(is_accepted, F.col("reply_id").cast("string")).alias("remote_id"),
            F.when(~is_accepted, F.col("detail")).alias("reason"),
        )
        requests_df = documents_df.filter(F.col("kind") != ITEM_PAGE)
        requests_df = requests_df.select(
            *_REPLY_KEY, "key", _sequence_number(F.length("key"), "key")
        )
        replies_df = unused_df.select(
            *_REPLY_KEY, reply.alias("r"), _sequence_number("reply_id")
        )
        joined_df = skew_lookup_join(requests_df, replies_df, [*_REPLY_KEY, "turn"])

        default_status = F.when(F.col("kind") == ITEM_PAGE, DELIVERED).otherwise(
            PENDING
        )
        receipts_df = documents_df.join(joined_df, ["kind", "key"], "left").select(
            "kind", "key", "r.*"
        )
        return receipts_df.withColumn("status", F.coalesce("status", default_status))


def _sequence_number(*order_by: Column | str) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(*_REPLY_KEY).orderBy(*order_by))
        .alias("turn")
    )
