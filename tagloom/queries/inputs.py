"""Shared query inputs, as DataFrames and SQL common table expressions (CTEs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.labels import SUBJECT_CODES
from tagloom.models.tokenizers import Tokenizer
from tagloom.operators.examples import filter_valid_examples
from tagloom.runtime import repartition_if_needed
from tagloom.sources.checkpoints import (
    EncoderTables,
    Epoch,
    WeightTable,
    load_tokenizer,
)
from tagloom.sources.tables import read_table, get_table_path

# Epochs of the provided checkpoints: one for serving and an earlier one for evaluation and fine-tuning.
SERVED_EPOCH = 5
EARLIER_EPOCH = 2

ENCODER_HEADS = 2


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a standard table, repartitioning it if needed for expensive per-row processing."""
    df = read_table(spark, data_dir, table_name)
    return repartition_if_needed(df, df.columns[0])


def examples_to_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid examples from all splits for tokenization."""
    return filter_valid_examples(read_repartitioned(spark, data_dir, "split_examples"))


def wordpieces(spark: SparkSession, data_dir: str) -> Tokenizer:
    """Load the tokenizer from the subword vocabulary in ``data_dir``."""
    return load_tokenizer(spark, get_table_path(data_dir, "wordpieces"))


def provided_run(data_dir: str) -> WeightTable:
    """Return the training run whose weights are provided with the dataset."""
    return WeightTable(
        get_table_path(data_dir, "checkpoint_weights"),
        get_table_path(data_dir, "wordpieces"),
    )


def provided_checkpoint(data_dir: str, epoch: int = SERVED_EPOCH) -> Epoch:
    """Return the provided training run's checkpoint for ``epoch``."""
    return Epoch(provided_run(data_dir), epoch)


def provided_encoder(data_dir: str, stage: str) -> EncoderTables:
    """Return the encoder provided with the dataset; ``stage`` is ``pretrained`` or ``finetuned``."""
    paths = (
        get_table_path(data_dir, name)
        for name in (f"{stage}_tokens", f"{stage}_layers", "wordpieces")
    )
    return EncoderTables(*paths, ENCODER_HEADS)


WHITE_SPACE_SQL = r"\t-\r\x{85}\p{Z}"
WORD_COUNT_SQL = (
    rf"len(regexp_extract_all(abstract_text, '[^{WHITE_SPACE_SQL}\x1c-\x1f]+'))::INT"
)
STATUS_SQL = "CASE WHEN abstract_text IS NULL THEN 'missing' WHEN abstract_text = '' THEN 'empty' ELSE 'ok' END"
CODE_ORDER_SQL = str(list(SUBJECT_CODES))

KEPT_SQL = "kept AS (SELECT * FROM articles QUALIFY row_id = min(row_id) OVER (PARTITION BY abstract_text))"

CHECKED_EXAMPLES_SQL = f"""
checked AS (
    SELECT * EXCLUDE (items),
           CASE WHEN len(items) = 15 AND list_has_all(['0', '1'], items) THEN items::INT[] END AS labels
    FROM (SELECT *, regexp_extract_all(trim(label_vector, '''[]'), '[^{WHITE_SPACE_SQL}]+') AS items
          FROM split_examples)),
usable AS (SELECT * FROM checked WHERE labels IS NOT NULL AND abstract_text IS NOT NULL)"""

REQUEST_TEXT_SQL = """(SELECT CASE WHEN member.type = 'VARCHAR' THEN member.value ->> '$' END
    FROM json_each(CASE WHEN json_valid(r.body) THEN r.body END) member
    WHERE member.key = 'texts' ORDER BY member.id DESC LIMIT 1)"""

JUDGED_REQUESTS_SQL = f"""
judged AS (
    SELECT *, {STATUS_SQL} AS status
    FROM (SELECT r.*, {REQUEST_TEXT_SQL} AS abstract_text FROM (SELECT DISTINCT * FROM predict_requests) r)),
accepted AS (SELECT * FROM judged WHERE status = 'ok')"""

OUTCOMES_SQL = """count(*) AS n,
           count(*) FILTER (logit > cut AND bit = 1) AS tp,
           count(*) FILTER (logit > cut AND bit = 0) AS fp,
           count(*) FILTER (logit <= cut AND bit = 1) AS fn,
           tp / greatest(tp + fp, 1) AS label_precision,
           tp / greatest(tp + fn, 1) AS label_recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS label_f1"""

MACRO_SQL = "avg(label_precision) AS macro_precision, avg(label_recall) AS macro_recall, avg(label_f1) AS macro_f1"


def label_lists_sql(source: str, column: str = "meshroot") -> str:
    """Build CTEs: ``parsed`` adds ``names`` and ``codes``; ``labelled`` keeps valid lists and adds ``code_set``."""
    name_pattern = r"""(''[^''\\\r\n]*''|"[^"\\\r\n]*")"""
    return rf"""
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match({column}, ' *\[ *({name_pattern} *(, *{name_pattern} *)*)?\] *')
                THEN [quoted[2:-2] FOR quoted IN regexp_extract_all({column}, '{name_pattern}')] END AS names,
           [string_split(one, '[')[-1][:-2] FOR one IN names] AS codes
    FROM {source}),
labelled AS (SELECT *, list_sort(list_distinct(codes)) AS code_set FROM parsed WHERE names IS NOT NULL)"""


def decoded_sql(vector_col: str) -> str:
    """Build a SQL expression that decodes a multi-hot vector column into comma-separated codes."""
    codes_sql = f"[{CODE_ORDER_SQL}[place] FOR place IN range(1, 16) IF {vector_col}[place] = 1]"
    return (
        f"CASE WHEN {vector_col} IS NOT NULL THEN array_to_string({codes_sql}, ',') END"
    )


def tokens_sql(source: str) -> str:
    """``tokenized`` has the ``tokens`` and ``input_ids`` of each distinct text. It needs WITH RECURSIVE."""
    punct_and_cjk_chars = (
        r"\p{P}$+<=>^`|~\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}"
        r"\x{20000}-\x{2A6DF}\x{2A700}-\x{2CEAF}\x{2F800}-\x{2FA1F}"
    )
    cleaned_text_sql = (
        r"regexp_replace(regexp_replace(abstract_text, '[\t\n\r]', ' ', 'g'), "
        r"'[\p{Cc}\p{Cf}\p{Co}\x{FFFD}]', '', 'g')"
    )
    return f"""
texts AS (SELECT row_number() OVER (ORDER BY abstract_text) AS text_no, abstract_text
          FROM (SELECT DISTINCT abstract_text FROM {source} WHERE abstract_text IS NOT NULL)),
words AS (
    SELECT text_no, unnest(found) AS word, generate_subscripts(found, 1) AS word_no
    FROM (SELECT text_no, regexp_extract_all({cleaned_text_sql}, '[{punct_and_cjk_chars}]|[^{WHITE_SPACE_SQL}{punct_and_cjk_chars}]+') AS found FROM texts)),
cuts(word, rest, pieces) AS (
    SELECT DISTINCT word, word, []::BIGINT[] FROM words WHERE length(word) <= 100
    UNION ALL
    SELECT word, substr(rest, max(n) + 1), list_append(pieces, arg_max(token_id, n))
    FROM (SELECT *, unnest(range(1, length(rest) + 1)) AS n FROM cuts)
    JOIN wordpieces ON token = if(rest = word, '', '##') || substr(rest, 1, n)
    GROUP BY word, rest, pieces),
tokenized AS (
    SELECT abstract_text, coalesce(found, []) AS tokens,
           [{special_id_sql("CLS")}] || coalesce(found, [])[:98] || [{special_id_sql("SEP")}] AS input_ids
    FROM texts LEFT JOIN (
        SELECT text_no, flatten(list(coalesce(pieces, [{special_id_sql("UNK")}]) ORDER BY word_no)) AS found
        FROM words LEFT JOIN (SELECT * FROM cuts WHERE rest = '') USING (word) GROUP BY text_no) USING (text_no))"""


def special_id_sql(token_name: str) -> str:
    """Build a subquery that looks up a special token's ID, given its name without brackets."""
    return f"(SELECT token_id FROM wordpieces WHERE token = '[{token_name}]')"


def scores_sql(source: str) -> str:
    """Build CTEs: ``scores`` has a ``logit`` per text, epoch and code; ``answers`` a ``prediction`` per text and epoch."""
    return f"""{tokens_sql(source)},
sums AS (
    SELECT text_no, epoch, code, sum(weight::DOUBLE) AS logit
    FROM (SELECT text_no, unnest(input_ids) AS token_id FROM tokenized JOIN texts USING (abstract_text))
    JOIN checkpoint_weights USING (token_id) GROUP BY ALL),
scores AS (
    SELECT abstract_text, epoch, code, place, coalesce(logit, 0) AS logit
    FROM (SELECT *, unnest({CODE_ORDER_SQL}) AS code, unnest(range(1, 16)) AS place
          FROM (SELECT *, unnest((SELECT list(DISTINCT epoch) FROM checkpoint_weights)) AS epoch FROM texts))
    LEFT JOIN sums USING (text_no, epoch, code)),
answers AS (
    SELECT abstract_text, epoch, coalesce(string_agg(code, ',' ORDER BY place) FILTER (logit > 0), '') AS prediction
    FROM scores GROUP BY ALL)"""
