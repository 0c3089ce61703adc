-- uses: phone_number_as_of
SELECT *, greatest(*COLUMNS(* EXCLUDE (register_based_id, base_month, device_no))) AS is_number_valued
FROM (
    SELECT register_based_id, base_month, device_no,
        (length(n) >= 4 AND n[1:2] = n[3:4])::INT AS same_double,
        (length(n) >= 4 AND n[1] = n[2] AND n[3] = n[4])::INT AS double_double,
        (n[1:3] IN [repeat(d, 3) FOR d IN digits])::INT AS triple_start,
        (n[2:4] IN [repeat(d, 3) FOR d IN digits])::INT AS triple_end,
        (length(n) >= 4 AND n[1] = n[4] AND n[2] = n[3])::INT AS valid_bronze,
        (n[:4] IN ('8888', '8811', '9999', '9911'))::INT AS premium_index,
        (n[:4] IN ('8800', '8810') OR n[:4] IN [i::VARCHAR FOR i IN generate_series(9900, 9910)])::INT AS gold_pre,
        (n[:4] IN ('8911', '8611') OR n[:4] IN [i::VARCHAR FOR i IN generate_series(8801, 8809)])::INT AS silver_pre,
        (n[5:] IN [repeat(d, 4) FOR d IN digits])::INT AS gold_e,
        list_bool_or([contains(n, repeat(d, 5)) FOR d IN digits])::INT AS cons_gold,
        (n[4:] IN [repeat(d, 5) FOR d IN digits])::INT AS sub_super_end,
        (n[3:] IN [repeat(d, 6) FOR d IN digits])::INT AS super_ended
    FROM (SELECT *, coalesce(device_no, '') AS n, range(10)::VARCHAR[] AS digits FROM phone_number_as_of)
)
