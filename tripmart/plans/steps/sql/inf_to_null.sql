-- The finite prices and distances.
-- uses: departures_finite_values
SELECT servico, saida, preco, precooriginal, km FROM departures_finite_values
