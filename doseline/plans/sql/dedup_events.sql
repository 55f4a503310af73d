-- uses: filter_live
SELECT DISTINCT ON (unique_id) *, 1::BIGINT AS _row_rank
FROM filter_live
ORDER BY action_flag = 'update' DESC, vaccination_datetime DESC, _loaded_at DESC, _source_file DESC, _load_seq DESC
