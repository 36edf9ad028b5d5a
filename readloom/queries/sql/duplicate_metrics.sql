SELECT library,
    count(*) FILTER (is_pair) AS pairs,
    count(*) FILTER (NOT is_pair) AS singles,
    count(*) FILTER (is_pair AND is_duplicate) AS duplicate_pairs,
    count(*) FILTER (NOT is_pair AND is_duplicate) AS duplicate_singles,
    max(if(is_pair, copies, 0)) AS largest_set,
    (2 * duplicate_pairs + duplicate_singles) / (2 * pairs + singles) AS duplicate_rate
FROM judged_templates
GROUP BY library
