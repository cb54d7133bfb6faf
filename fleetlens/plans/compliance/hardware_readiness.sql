-- uses: current_snapshots, readiness_checks
WITH facts AS (
    SELECT machine_id, readiness.collected IS TRUE AS collected,
           [storage, memory, tpm, processor, secure_boot] AS results,
           (readiness.collected
            AND contains(lower(readiness.cpu_name), 'i7-7820hq cpu @ 2.90ghz')
            AND lower(trim(readiness.model, ' ')) IN ('surface studio 2', 'precision 5520')) IS TRUE AS overridden
    FROM current_snapshots
    JOIN readiness_checks USING (machine_id)
)
SELECT
    machine_id,
    CASE
        WHEN NOT collected THEN -2
        WHEN overridden THEN 0
        WHEN list_contains(results, 'FAIL') THEN 1
        WHEN list_contains(results, 'UNDETERMINED') THEN -1
        ELSE 0
    END AS return_code,
    ['FAILED TO RUN', 'UNDETERMINED', 'CAPABLE', 'NOT CAPABLE'][return_code + 3] AS return_result,
    coalesce(array_to_string(
        list_filter(['Storage, ', 'Memory, ', 'TPM, ', 'Processor, ', 'SecureBoot, '],
                    lambda name, i: results[i] = 'FAIL'), ''
    ), '') AS return_reason,
    overridden
FROM facts
