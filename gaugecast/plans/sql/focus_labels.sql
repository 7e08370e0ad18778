SELECT metric, pod, cpu, device, interface, note, le,
       list_where(['pod', 'cpu', 'device', 'interface', 'note', 'le'],
                  [text IS NOT NULL FOR text IN [pod, cpu, device, interface, note, le]]) AS filled_labels,
       count(*) AS n_chunks, count(DISTINCT cgroup) AS n_cgroups
FROM series_chunks
GROUP BY metric, pod, cpu, device, interface, note, le
