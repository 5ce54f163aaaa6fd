WITH classes AS (SELECT day, CASE WHEN list_max([x.value FOR x IN weather]) > 0 THEN 'wet' ELSE 'dry' END AS day_class FROM daily WHERE list_max([x.value FOR x IN weather]) IS NOT NULL), per AS (SELECT nullif(upper(regexp_replace(regexp_replace(d.call_type_original_desc, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+', ' ', 'g')), '') AS call_type, count(*) FILTER (WHERE c.day_class = 'wet') AS wet_calls, count(*) FILTER (WHERE c.day_class = 'dry') AS dry_calls FROM docs d JOIN classes c USING (day) GROUP BY 1), shares AS (SELECT call_type, wet_calls, dry_calls, wet_calls / nullif(sum(wet_calls) OVER (), 0) AS wet_share, dry_calls / nullif(sum(dry_calls) OVER (), 0) AS dry_share FROM per) SELECT call_type, wet_calls, dry_calls, wet_share, dry_share, wet_share - dry_share AS share_shift FROM shares
