"""DuckDB SQL reference queries for :mod:`termweave.queries.corpus`."""

from termweave.queries.features_sql import WEIGHTED
from termweave.queries.text_sql import build_analysis_ctes

TRAIN_TEST_SPLIT = """
SELECT doc_id, (folder = 'pos')::INTEGER AS label, ('0x' || left(md5('0:' || doc_id), 8))::BIGINT / 4294967296 AS u,
       if(u < 0.6, 'train', 'test') AS side
FROM train_files WHERE folder IN ('pos', 'neg')"""

CONFLICTING_LABELS = """
SELECT sha256(text) AS text_sha256,
       count(*) FILTER (folder = 'pos') AS n_pos, count(*) FILTER (folder = 'neg') AS n_neg,
       min(doc_id) FILTER (folder = 'pos') AS first_pos, min(doc_id) FILTER (folder = 'neg') AS first_neg
FROM train_files WHERE text IS NOT NULL GROUP BY text HAVING n_pos > 0 AND n_neg > 0"""

_VALIDATED_UPLOADS = """
SELECT DISTINCT *, try(decode(content)) AS text,
       CASE WHEN is_deleted THEN 'deleted' WHEN content IS NULL THEN 'no_content' WHEN text IS NULL THEN 'bad_utf8'
            WHEN folder IN ('pos', 'neg') THEN 'ok' ELSE 'bad_folder' END AS status
FROM file_uploads"""

VALIDATE_UPLOADS = f"""
SELECT upload_id, doc_id, status, CASE WHEN status = 'ok' THEN length(text) END AS n_chars FROM ({_VALIDATED_UPLOADS})"""

MERGE_UPLOADS = f"""
SELECT doc_id, site, folder, file_name, text, modified_at
FROM (SELECT *, 'ok' AS status FROM train_files
      UNION ALL BY NAME SELECT * FROM ({_VALIDATED_UPLOADS}) WHERE status IN ('ok', 'deleted'))
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC, upload_id DESC NULLS LAST) = 1
    AND status = 'ok'"""

REFRESH_VOCABULARY = f"""{WEIGHTED},
merged AS (SELECT * FROM ({MERGE_UPLOADS}) WHERE folder IN ('pos', 'neg')), {build_analysis_ctes("merged", "new_")}
SELECT term, coalesce(vocabulary.df, 0) AS df_before, coalesce(now.df, 0) AS df,
       ln((1 + (SELECT count(*) FROM merged)) / (1 + now.df)) + 1 AS idf
FROM vocabulary FULL JOIN (SELECT term, count(*) AS df FROM new_terms GROUP BY term) now USING (term)"""
