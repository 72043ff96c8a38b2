WITH b AS (SELECT stage, conversion_from_previous_pct FROM funnel_rows ORDER BY conversion_from_previous_pct, stage_order LIMIT 1)
SELECT stage, conversion_from_previous_pct,
       CASE WHEN conversion_from_previous_pct < 50 THEN 'High' ELSE 'Medium' END AS confidence,
       'Only ' || CAST(conversion_from_previous_pct AS VARCHAR) || '% of users reach ' || stage
         || ' from the previous stage, the largest drop in the funnel.' AS trigger,
       'Investigate and redesign the step into ' || stage
         || ': user research, friction audit and an A/B test of a simpler flow.' AS recommendation
FROM b WHERE conversion_from_previous_pct < 60
