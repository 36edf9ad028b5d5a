SELECT contig, frag_start + unnest(range(length(seq))) AS pos, unnest(string_split(upper(seq), '')) AS ref_base
FROM ref_fragments
