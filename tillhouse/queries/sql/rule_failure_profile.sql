-- with: backlog, cleaning, rules
SELECT origem, motivo, count(*) AS records,
    count(*) FILTER (broken) AS failing,
    count(*) FILTER (broken AND reason <> motivo) AS masked,
    count(*) FILTER (broken AND len(list_filter(flags, lambda flag: flag)) = 1) AS only_failure
FROM (
    SELECT origem, reason, [bad_id, bad_date, bad_quantity, bad_price, bad_product] AS flags,
        unnest([bad_id, bad_date, bad_quantity, bad_price, bad_product]) AS broken,
        unnest(['venda_id_origem_ausente', 'data_venda_invalida', 'quantidade_invalida',
                'valor_unitario_invalido', 'produto_invalido_ou_incompativel']) AS motivo
    FROM scaled
)
GROUP BY origem, motivo
