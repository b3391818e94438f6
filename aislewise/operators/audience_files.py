"""Parse raw lines from legacy audience files into audience records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.csv_records import (
    parse_header,
    identifier,
    get_field_by_name,
    split_csv_record,
    unquote,
)
from aislewise.policy import ACTIVE, LAPSED
from aislewise.sources.schemas import AUDIENCE_LOG_SCHEMA, ID, TEXT, build_schema

# Fields read from audience files. Each file layout has a subset of them, in the order given by its header.
AUDIENCE_RECORD_SCHEMA = build_schema(
    member_id=ID, subclass_id=ID, doc_type=TEXT, doc_number=TEXT, email=TEXT, phone=TEXT
)

# Patterns that extract the tag from a file name: before the first dot, between ", " and " -", or the second word.
TAG_BEFORE_DOT = r"\A([^.]*)"
TAG_AFTER_COMMA = r"(?s), (.*?) -"
TAG_SECOND_WORD = r"\A[^ ]* ([^ ]*) "


@dataclass(frozen=True)
class AudienceFileSpec:
    """Metadata and naming conventions for one campaign's folder of audience files."""

    folder: str
    launch_date: date
    tag_pattern: str
    profiles: Mapping[str, str]
    has_documents: bool = False

    def profile(self) -> Column:
        """Map the file name's tag to a profile, or null if the tag is unknown."""
        profile_by_tag = F.create_map(
            *(F.lit(text) for entry in self.profiles.items() for text in entry)
        )
        return F.try_element_at(profile_by_tag, extract_file_tag(self.tag_pattern))


# Campaigns whose files were never loaded into the audience log, with the tags used in their file names.
BACKFILL_FILE_SPECS = (
    AudienceFileSpec(
        "Flyer 01",
        date(2024, 1, 4),
        TAG_BEFORE_DOT,
        {"Segm 3": ACTIVE, "Segm 5": LAPSED},
        True,
    ),
    AudienceFileSpec(
        "Flyer 04", date(2024, 1, 25), TAG_AFTER_COMMA, {"S3": ACTIVE, "S5": LAPSED}
    ),
    AudienceFileSpec(
        "Flyer 07",
        date(2024, 2, 15),
        TAG_SECOND_WORD,
        {"Activos": ACTIVE, "Abandonadores": LAPSED},
    ),
)


def extract_file_tag(pattern: str = TAG_BEFORE_DOT) -> Column:
    """Extract the audience segment tag from the file name."""
    return F.regexp_extract("file_name", pattern, 1)


def parse_audience_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into the `AUDIENCE_RECORD_SCHEMA` fields and a `reject_reason`, which is null for valid records."""
    source_cols = ["folder", "file_name", "line_no", "line_text"]
    header, fields = F.col("header"), F.col("fields")
    split_df = lines_df.withColumn("header", parse_header(F.col("header_text")))
    split_df = split_df.withColumn("fields", split_csv_record(F.col("line_text")))
    is_malformed = header.isNull() | fields.isNull()
    parse_error = F.when(is_malformed, "malformed").when(
        F.size(header) != F.size(fields), "field_count"
    )
    raw_fields = [
        get_field_by_name(header, fields, name).alias(name)
        for name in AUDIENCE_RECORD_SCHEMA.names
    ]
    # The generator blocks predicate pushdown. Without it, every downstream filter on a field would re-split the line.
    records_df = split_df.select(
        *source_cols,
        F.inline(F.array(F.struct(*raw_fields, parse_error.alias("reject_reason")))),
    )

    unquoted_df = records_df.withColumns(
        {name: unquote(F.col(name)) for name in AUDIENCE_RECORD_SCHEMA.names}
    )
    id_cols = [field.name for field in AUDIENCE_RECORD_SCHEMA if field.dataType == ID]
    reject_reason = F.coalesce(
        "reject_reason",
        *(F.when(F.col(name).isNull(), f"bad_{name}") for name in id_cols),
    )
    return unquoted_df.withColumns(
        {name: identifier(F.col(name)) for name in id_cols}
    ).withColumn("reject_reason", reject_reason)


def accepted(records_df: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records_df.where("reject_reason IS NULL")


def rejected(records_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location and reject reason."""
    invalid_df = records_df.where("reject_reason IS NOT NULL")
    return invalid_df.select(
        "folder", "file_name", "line_no", "line_text", "reject_reason"
    )


def profile_audience_folders(
    lines_df: DataFrame, tag_pattern: str = TAG_BEFORE_DOT
) -> DataFrame:
    """Count files, accepted and rejected lines, and distinct accepted members and subclasses per folder and tag."""
    is_valid = F.col("reject_reason").isNull()
    return (
        parse_audience_lines(lines_df)
        .groupBy("folder", extract_file_tag(tag_pattern).alias("tag"))
        .agg(
            F.count_distinct("file_name").alias("files"),
            F.count_if(is_valid).alias("accepted"),
            F.count_if(~is_valid).alias("rejected"),
            F.count_distinct(F.when(is_valid, F.col("member_id"))).alias("members"),
            F.count_distinct(F.when(is_valid, F.col("subclass_id"))).alias(
                "subclasses"
            ),
        )
    )


def build_backfill_rows(
    records_df: DataFrame, members_df: DataFrame, file_specs: Sequence[AudienceFileSpec]
) -> DataFrame:
    """Convert accepted records to audience log rows, with the file name in `source`.

    If a spec's files have no identity document fields, these are looked up in `members_df`.
    """
    folder = F.col("folder")
    has_documents = folder.isin(
        [spec.folder for spec in file_specs if spec.has_documents]
    )
    documents_df = members_df.select(
        "member_id", F.struct("doc_type", "doc_number").alias("on_record")
    )
    valid_df = accepted(records_df).where(
        folder.isin([spec.folder for spec in file_specs])
    )
    derived_cols = {
        "campaign": folder,
        "launch_date": F.coalesce(
            *(F.when(folder == spec.folder, spec.launch_date) for spec in file_specs)
        ),
        "profile": F.coalesce(
            *(F.when(folder == spec.folder, spec.profile()) for spec in file_specs)
        ),
        "doc_type": F.when(has_documents, F.col("doc_type")).otherwise(
            F.col("on_record.doc_type")
        ),
        "doc_number": F.when(has_documents, F.col("doc_number")).otherwise(
            F.col("on_record.doc_number")
        ),
        "source": F.col("file_name"),
    }
    return (
        valid_df.join(documents_df, "member_id", "left")
        .withColumns(derived_cols)
        .select(*AUDIENCE_LOG_SCHEMA.names, "source")
    )
