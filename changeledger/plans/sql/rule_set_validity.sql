-- Every stored rule set with its rule count and whether each rule is well formed.
WITH rules AS (SELECT DISTINCT ON (rule_set, rule_order) * FROM dq_rules),
checked AS (
  SELECT rule_set,
         coalesce(name IS NOT NULL
           AND coalesce(criticality IN ('error', 'warn'), false)
           AND coalesce(function IN ('is_not_null', 'is_not_null_and_not_empty', 'regex_match',
                                     'sql_expression', 'is_unique'), false)
           AND (function NOT IN ('is_not_null', 'is_not_null_and_not_empty', 'regex_match')
                OR arguments.column IS NOT NULL)
           AND (function <> 'regex_match' OR arguments.regex IS NOT NULL)
           AND (function <> 'sql_expression' OR arguments.expression IS NOT NULL)
           AND (function <> 'is_unique' OR (arguments.columns IS NOT NULL AND len(arguments.columns) > 0
                                            AND list_count(arguments.columns) = len(arguments.columns))), false)
         AND (name IS NULL OR count(*) OVER (PARTITION BY rule_set, name) = 1) AS ok
  FROM rules)
SELECT rule_set, CAST(count(*) AS BIGINT) AS rule_count, bool_and(ok) AS valid FROM checked GROUP BY rule_set
