"""Jobs that process uploaded workbooks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.transforms import YEO_JOHNSON
from tillroll.incremental.batching import split_by_time
from tillroll.incremental.workbooks import WorkbookStore
from tillroll.operators import revenue
from tillroll.operators.cleaning import clean_lines, add_derived_columns
from tillroll.operators.outliers import IQR_MULTIPLIER
from tillroll.operators.rfm import build_rfm_table
from tillroll.operators.segmentation import SegmentModel, fit_segmentation
from tillroll.schemas import RFM_COLUMNS, RFM_TABLE_COLUMNS
from tillroll.sources.tables import read_uploads
from tillroll.sources.workbook_profile import profile_columns
from tillroll.sources.workbooks import (
    WorkbookTables,
    parse_and_validate_rows,
    current_lines,
    load_workbooks,
    get_rejections,
)
from tillroll.storage.folders import TableFolder, resolve_output_folder
from tillroll.storage.scratch import scratch_scope


def workbook_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each uploaded workbook's columns before ingestion: headers, cell types, date system and date range."""
    return profile_columns(read_uploads(spark, data_dir))


def workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploaded workbooks into one typed line item table, quarantining invalid files and rows."""
    return load_workbooks(
        read_uploads(spark, data_dir), resolve_output_folder(spark, output_dir).write
    ).lines


def workbook_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected workbooks and rows to the quarantine table with their rejection reasons."""
    rejected_df = get_rejections(parse_and_validate_rows(read_uploads(spark, data_dir)))
    return resolve_output_folder(spark, output_dir).write("quarantine", rejected_df)


def workbook_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally upsert line items as corrected workbooks are re-uploaded under the same file name."""
    store = WorkbookStore(resolve_output_folder(spark, output_dir, "workbook_upsert"))
    for batch_df in split_by_time(
        read_uploads(spark, data_dir), "uploaded_at", batches
    ):
        store.load(batch_df)
    return store.current_lines()


@scratch_scope()
def workbooks_to_revenue_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load workbooks and write cleaned line items, the RFM table and four revenue reports, overwriting on rerun."""
    output = resolve_output_folder(spark, output_dir)
    workbook_tables = load_workbooks(read_uploads(spark, data_dir), output.write)
    lines_df = output.write(
        "clean_lines", add_derived_columns(clean_lines(current_lines(workbook_tables)))
    )
    reports = {
        f"{name}_revenue": report
        for name, report in revenue.build_overview_reports(lines_df).items()
    }
    written_tables = output.write_all(
        {
            "customer_rfm": lambda: build_rfm_table(lines_df).select(
                *RFM_TABLE_COLUMNS
            ),
            **reports,
        }
    )
    return reduce(DataFrame.union, [written_tables[name] for name in reports])


@scratch_scope()
def workbooks_to_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preset: str = YEO_JOHNSON,
    k: int = 2,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Load workbooks, fit and save a segmentation model, and label customers; outliers get a null label.

    Each stage writes its table, and a rerun in the same output folder skips completed stages. The model and labels
    are written to a subfolder per preset, k and multiplier, so changing these parameters reuses the upstream stages.
    """
    output = resolve_output_folder(spark, output_dir, "workbooks_to_segments")
    uploads = read_uploads(spark, data_dir)
    _require_same_uploads(output, uploads)
    if output.has("load_log"):
        workbook_tables = WorkbookTables(*map(output.read, WorkbookTables._fields))
    else:
        workbook_tables = load_workbooks(uploads, output.write)
    lines_df = output.write_once(
        "clean_lines", lambda: clean_lines(current_lines(workbook_tables))
    )
    rfm_df = output.write_once(
        "customer_rfm", lambda: build_rfm_table(lines_df).select(*RFM_TABLE_COLUMNS)
    )
    rfm_df = rfm_df.select(*RFM_COLUMNS)

    model_folder = output.subfolder(
        f"{preset}_k{k}"
        + ("" if multiplier == IQR_MULTIPLIER else f"_iqr{multiplier:g}")
    )
    model_df = model_folder.write_once(
        "segment_model",
        lambda: fit_segmentation(rfm_df, preset, k, multiplier).model.to_table(spark),
    )
    return model_folder.write_once(
        "labelled_customers",
        lambda: SegmentModel.from_table(model_df).score(rfm_df).drop("distance"),
    )


def _require_same_uploads(output: TableFolder, uploads: DataFrame) -> None:
    """Refuse to resume from stages that were built from other uploads."""
    fingerprint_df = uploads.agg(
        F.count("*").alias("upload_count"),
        F.bit_xor(F.xxhash64("workbook_id", "file_name", "uploaded_at")).alias(
            "checksum"
        ),
    )
    if not output.has("uploads_fingerprint"):
        output.write("uploads_fingerprint", fingerprint_df)
    elif output.read("uploads_fingerprint").first() != fingerprint_df.first():
        raise ValueError(
            f"{output.root} holds a run on other uploads; choose a new output folder"
        )
