"""Reference SQL, run by DuckDB over the same tables, for the queries whose result SQL can state.

Each constant lives beside its job's code; this module only gathers them by
query name.
"""

from promptlake.plans import corpus, retrieval, vectors

ORACLE_SQL: dict[str, str] = {
    "table_overview": corpus.TABLE_OVERVIEW_SQL,
    "null_counts": corpus.NULL_COUNTS_SQL,
    "value_counts": corpus.VALUE_COUNTS_SQL,
    "top_values": corpus.TOP_VALUES_SQL,
    "text_length_stats": corpus.TEXT_LENGTH_STATS_SQL,
    "list_length_stats": corpus.LIST_LENGTH_STATS_SQL,
    "prompt_text_features": corpus.PROMPT_TEXT_FEATURES_SQL,
    "flag_rates": corpus.FLAG_RATES_SQL,
    "top_placeholders": corpus.TOP_PLACEHOLDERS_SQL,
    "top_tags": corpus.TOP_TAGS_SQL,
    "head_rows": corpus.HEAD_ROWS_SQL,
    "shortest_texts": corpus.SHORTEST_TEXTS_SQL,
    "longest_texts": corpus.LONGEST_TEXTS_SQL,
    "filter_templated": corpus.FILTER_TEMPLATED_SQL,
    "rows_at_positions": corpus.ROWS_AT_POSITIONS_SQL,
    "latest_prompt_revisions": corpus.LATEST_PROMPT_REVISIONS_SQL,
    "extract_placeholders": corpus.EXTRACT_PLACEHOLDERS_SQL,
    "placeholder_consistency": corpus.PLACEHOLDER_CONSISTENCY_SQL,
    "parse_created_at": corpus.PARSE_CREATED_AT_SQL,
    "validate_corpus": corpus.VALIDATE_CORPUS_SQL,
    "quarantine_invalid_prompts": corpus.QUARANTINE_INVALID_PROMPTS_SQL,
    "build_embedding_inputs": corpus.BUILD_EMBEDDING_INPUTS_SQL,
    "config_length_stats": corpus.CONFIG_LENGTH_STATS_SQL,
    "metadata_csv_round_trip": corpus.METADATA_CSV_ROUND_TRIP_SQL,
    "embedding_shape": vectors.EMBEDDING_SHAPE_SQL,
    "validate_vectors": vectors.VALIDATE_VECTORS_SQL,
    "alignment_counts": vectors.ALIGNMENT_COUNTS_SQL,
    "write_vectors_partitioned": vectors.WRITE_VECTORS_PARTITIONED_SQL,
    "load_collections": vectors.LOAD_COLLECTIONS_SQL,
    "fetch_records_by_id": vectors.FETCH_RECORDS_BY_ID_SQL,
    "collection_add_incremental": vectors.COLLECTION_ADD_INCREMENTAL_SQL,
    "refresh_search_collections": vectors.REFRESH_SEARCH_COLLECTIONS_SQL,
    "config_vector_agreement": vectors.CONFIG_VECTOR_AGREEMENT_SQL,
    "cosine_top_k": retrieval.COSINE_TOP_K_SQL,
    "word_search": retrieval.WORD_SEARCH_SQL,
    "filtered_search": retrieval.FILTERED_SEARCH_SQL,
    "metadata_search": retrieval.METADATA_SEARCH_SQL,
    "rerank_by_engagement": retrieval.RERANK_BY_ENGAGEMENT_SQL,
    "search_results_with_records": retrieval.SEARCH_RESULTS_WITH_RECORDS_SQL,
    "compare_configs": retrieval.COMPARE_CONFIGS_SQL,
    "resolve_judgments": retrieval.RESOLVE_JUDGMENTS_SQL,
    "retrieval_metrics": retrieval.RETRIEVAL_METRICS_SQL,
    "evaluate_configs": retrieval.EVALUATE_CONFIGS_SQL,
    "hash_embed_queries": retrieval.HASH_EMBED_QUERIES_SQL,
    "compare_models": retrieval.COMPARE_MODELS_SQL,
    "encode_corpus_hashing": vectors.ENCODE_CORPUS_HASHING_SQL,
    "ingest_prompt_exports": corpus.INGEST_PROMPT_EXPORTS_SQL,
    "merge_exports_into_corpus": corpus.MERGE_EXPORTS_INTO_CORPUS_SQL,
    "build_ranking_fields": corpus.BUILD_RANKING_FIELDS_SQL,
    "search_by_language_difficulty": retrieval.SEARCH_BY_LANGUAGE_DIFFICULTY_SQL,
    "select_by_role": corpus.SELECT_BY_ROLE_SQL,
}
